SELECT competition, season, team, previous_points AS points, previous_goal_diff AS goal_diff FROM previous_standings
