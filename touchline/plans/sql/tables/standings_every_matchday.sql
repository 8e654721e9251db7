SELECT competition, season, matchday, team, played, scored AS goals_for, goal_diff, earned AS points, position
FROM matchday_tables
