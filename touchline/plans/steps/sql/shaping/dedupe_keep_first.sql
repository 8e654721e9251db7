SELECT DISTINCT ON (country_name, competition_name) * FROM catalogue_entries ORDER BY entry_id
