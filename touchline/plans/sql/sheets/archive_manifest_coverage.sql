WITH expected AS (
    SELECT printf('%02d%02d/%s.csv', season % 100, (season + 1) % 100, division) AS file_path, season, division
    FROM (SELECT unnest(range(1993, 2023))::INT AS season, division FROM division_names)
), usable AS (
    SELECT file_path
    FROM header_cells
    GROUP BY ALL
    HAVING list_has_all(list(field), ['Div', 'Date', 'HomeTeam', 'AwayTeam', 'FTHG', 'FTAG'])
)
SELECT file_path, season, division,
       CASE WHEN division IS NULL THEN 'unlisted' WHEN body IS NULL THEN 'missing'
            WHEN file_path IN (FROM usable) THEN 'present' ELSE 'unusable' END AS state
FROM expected FULL JOIN sheet_files USING (file_path)
