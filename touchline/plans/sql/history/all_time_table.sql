SELECT competition, team, count(*) AS seasons, sum(played)::BIGINT AS played, sum(won)::BIGINT AS won,
       sum(drawn)::BIGINT AS drawn, sum(lost)::BIGINT AS lost, sum(goal_diff)::BIGINT AS goal_diff,
       sum(points)::BIGINT AS points, count(*) FILTER (r.season IS NULL AND position = 1) AS titles,
       min(position) FILTER (r.season IS NULL) AS best_position,
       row_number() OVER (PARTITION BY competition ORDER BY sum(points) DESC, sum(goal_diff) DESC, team)::INT
           AS all_time_position
FROM standings LEFT JOIN running_leagues r USING (competition, season)
GROUP BY competition, team
