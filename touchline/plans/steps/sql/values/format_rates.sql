SELECT competition, season, team, printf('%.0f%%', win_rate * 100) AS win_pct,
       printf('%.2f', goals_for_pg) AS goals_for_pg, printf('%.2f', goals_against_pg) AS goals_against_pg,
       printf('%.2f', goal_diff_pg) AS goal_diff_pg, printf('%.2f', points_pg) AS points_pg,
       printf('%.0f', expected_points) AS expected_points
FROM standings
