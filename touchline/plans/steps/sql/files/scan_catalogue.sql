SELECT DISTINCT competition_id, season_id, match_id, match_date, kick_off, home_team, away_team, home_score, away_score,
       competition_name, season_name
FROM catalogue_matches
LEFT JOIN (SELECT DISTINCT ON (competition_id, season_id) * FROM catalogue_entries ORDER BY entry_id)
    USING (competition_id, season_id)
