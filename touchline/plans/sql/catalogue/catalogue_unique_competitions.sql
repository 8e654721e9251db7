SELECT *, count(*) OVER competition AS entries
FROM catalogue_entries
WINDOW competition AS (PARTITION BY country_name, competition_name)
QUALIFY entry_id = min(entry_id) OVER competition
