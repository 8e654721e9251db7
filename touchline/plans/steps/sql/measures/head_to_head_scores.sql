SELECT competition, season, team, focus_home_score, focus_away_score
FROM standings LEFT JOIN focus_records USING (competition, season, team)
