WITH months AS (
    SELECT competition, season, last_day(unnest(generate_series(
               date_trunc('month', min(kickoff)), date_trunc('month', max(kickoff)), INTERVAL 1 MONTH
           ))) AS month_end
    FROM games
    GROUP BY competition, season
), totals AS (
    SELECT competition, season, month_end, team, count(*) AS played, sum(margin)::BIGINT AS goal_diff,
           sum(points)::BIGINT AS points, sum(if(last_day(kickoff) = month_end, points, 0))::BIGINT AS month_points
    FROM months JOIN team_games USING (competition, season)
    WHERE kickoff::DATE <= month_end
    GROUP BY ALL
)
SELECT *, row_number() OVER (
              PARTITION BY competition, season, month_end ORDER BY points DESC, goal_diff DESC, team
          )::INT AS position
FROM totals
