SELECT competition, season, position, team, points, goal_diff FROM standings ORDER BY ALL
