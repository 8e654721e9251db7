SELECT competition, season, team, points_taken, share_taken, points_remaining FROM focus_records
