SELECT competition, season, team, points, goal_diff, position FROM standings
