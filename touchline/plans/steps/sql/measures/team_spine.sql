SELECT competition, season, team, played, won, drawn, lost, goals_for, goals_against, goal_diff, points
FROM cut_tables
WHERE cut = 'matchday_1'
