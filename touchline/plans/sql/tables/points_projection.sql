SELECT competition, season, team, played, points, 38 - played AS games_left, max_points, expected_points,
       row_number() OVER (PARTITION BY competition, season ORDER BY points_pg DESC, goal_diff DESC, team)::INT
           AS projected_position
FROM standings
