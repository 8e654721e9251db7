WITH listed AS (
    SELECT competition, season, [coalesce(h.team, home_team), coalesce(a.team, away_team)] AS teams,
           [home_goals, away_goals] AS goals
    FROM match_elements
    LEFT JOIN team_aliases h ON h.alias_name = home_team
    LEFT JOIN team_aliases a ON a.alias_name = away_team
    WHERE payload_id IN (SELECT payload_id FROM result_lists WHERE age = 1)
      AND home_goals + away_goals IS NOT NULL AND teams[1] <> teams[2]
), totals AS (
    SELECT competition, season, team, count(*) AS played, count(*) FILTER (own > other) AS won,
           count(*) FILTER (own = other) AS drawn, sum(own) AS scored, sum(other) AS conceded
    FROM (SELECT *, unnest(teams) AS team, unnest(goals) AS own, unnest(list_reverse(goals)) AS other FROM listed)
    GROUP BY ALL
)
SELECT competition, season,
       row_number() OVER (
           PARTITION BY competition, season ORDER BY 3 * won + drawn DESC, scored - conceded DESC, team
       )::INT AS position,
       team,
       '<tr><td>' || concat_ws(
           '</td><td>', position, coalesce(logo, '-'),
           replace(replace(replace(team, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
           played, won, drawn, played - won - drawn, scored, conceded, scored - conceded, 3 * won + drawn
       ) || '</td></tr>' AS row_html
FROM totals LEFT JOIN logos USING (team)
