SELECT competition, season, position, position_change, coalesce(logo, '-') AS logo, team, played, won, drawn, lost,
       goals_for, goals_against, goal_diff, points, f5, f4, f3, f2, f1, longest_unbeaten, games_since_loss,
       printf('%.0f%%', win_rate * 100) AS win_pct, printf('%.0f%%', form_points / 15 * 100) AS form_pct,
       printf('%.2f', points_pg) AS points_pg, coalesce(printf('%.2f', home_points_pg), '-') AS home_points_pg,
       coalesce(printf('%.2f', away_points_pg), '-') AS away_points_pg, printf('%.2f', goal_diff_pg) AS goal_diff_pg,
       clean_sheets, coalesce(focus_home_score, '-') AS focus_home_score,
       coalesce(focus_away_score, '-') AS focus_away_score, coalesce(points_taken::VARCHAR, '-') AS points_taken,
       coalesce(points_remaining::VARCHAR, '-') AS points_remaining,
       coalesce(printf('%.0f%%', share_taken * 100), '-') AS pct_taken, max_points,
       printf('%.0f', expected_points) AS expected_points, coalesce(label, '-') AS next_opponent
FROM movement
LEFT JOIN focus_records USING (competition, season, team)
LEFT JOIN (SELECT competition, season, team, label FROM team_fixtures WHERE fixture_no = 1)
    USING (competition, season, team)
LEFT JOIN logos USING (team)
