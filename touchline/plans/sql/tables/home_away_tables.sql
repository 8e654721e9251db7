SELECT *, row_number() OVER (
              PARTITION BY competition, season, venue
              ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC, team
          )::INT AS position
FROM (
    SELECT competition, season, team, venue, count(result) AS played, count(*) FILTER (margin > 0) AS won,
           count(*) FILTER (margin = 0) AS drawn, count(*) FILTER (margin < 0) AS lost,
           coalesce(sum(goals_for), 0)::BIGINT AS goals_for, coalesce(sum(goals_against), 0)::BIGINT AS goals_against,
           coalesce(sum(points), 0)::BIGINT AS points
    FROM (SELECT competition, season, team, unnest(['H', 'A']) AS venue FROM team_totals)
    LEFT JOIN team_games USING (competition, season, team, venue)
    GROUP BY ALL
)
