SELECT competition, season, team, played, won, drawn, lost, goals_for, goals_against, goal_diff, points, position,
       position_by_goals
FROM standings
