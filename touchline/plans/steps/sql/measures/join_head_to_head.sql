SELECT competition, season, team, points, points_taken, share_taken, points_remaining
FROM standings LEFT JOIN focus_records USING (competition, season, team)
