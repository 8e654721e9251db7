SELECT competition, season, count(*) AS row_count FROM league_matches GROUP BY ALL
