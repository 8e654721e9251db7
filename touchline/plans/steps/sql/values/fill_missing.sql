SELECT match_id, coalesce(COLUMNS('^(?:matchday|home_.*|away_.*)$')::VARCHAR, '-') AS '\0' FROM listing
