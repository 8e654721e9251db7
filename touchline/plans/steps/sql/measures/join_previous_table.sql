SELECT competition, season, team, position, previous_points, previous_goal_diff, previous_position FROM movement
