SELECT competition, season, team, focus_home_score,
       regexp_replace(focus_away_score, '(\d+)-(\d+)', '\2-\1') AS focus_away_score
FROM standings LEFT JOIN focus_records USING (competition, season, team)
