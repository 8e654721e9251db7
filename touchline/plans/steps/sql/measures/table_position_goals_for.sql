SELECT competition, season, team, points, goal_diff, goals_for, position_by_goals AS position FROM standings
