SELECT competition, season, team, coalesce(points_taken, 0) AS points_taken, share_taken,
       coalesce(points_remaining, 6) AS points_remaining
FROM standings LEFT JOIN focus_records USING (competition, season, team)
