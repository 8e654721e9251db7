SELECT competition, season, team, played, clean_sheets, win_rate, goals_for_pg, goals_against_pg, goal_diff_pg,
       points_pg, home_points_pg, away_points_pg
FROM standings
