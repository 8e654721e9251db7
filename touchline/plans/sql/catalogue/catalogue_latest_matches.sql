SELECT competition_id, season_id,
       row_number() OVER (
           PARTITION BY competition_id, season_id
           ORDER BY match_date DESC NULLS LAST, kick_off DESC NULLS LAST, match_id
       )::INT AS recency,
       competition_name, season_name, match_id, match_date, kick_off, home_team, away_team, home_score, away_score
FROM (SELECT DISTINCT * FROM catalogue_matches)
LEFT JOIN (SELECT DISTINCT ON (competition_id, season_id) * FROM catalogue_entries ORDER BY entry_id)
    USING (competition_id, season_id)
QUALIFY recency <= 20
