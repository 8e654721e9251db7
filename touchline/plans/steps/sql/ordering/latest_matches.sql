SELECT DISTINCT * FROM catalogue_matches
ORDER BY match_date DESC NULLS LAST, kick_off DESC NULLS LAST, match_id
LIMIT 20
