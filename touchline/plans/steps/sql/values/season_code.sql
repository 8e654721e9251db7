SELECT DISTINCT competition, season, printf('%02d%02d', season % 100, (season + 1) % 100) AS season_code
FROM league_matches
