SELECT printf('%02d%02d/%s.csv', season % 100, (season + 1) % 100, division) AS file_path, season, division
FROM (SELECT unnest(range(1993, 2023))::INT AS season, division FROM division_names)
