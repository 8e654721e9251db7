SELECT competition, season, team, goals_for_pg, goals_against_pg, goal_diff_pg, points_pg FROM standings
