WITH sheets AS (
    SELECT file_path, left(file_path, 4) AS season_code, count(*) OVER (PARTITION BY season_code) AS season_files
    FROM header_cells
    WHERE field = 'Div'
)
SELECT season_code, field AS column_name, count(*) AS files, season_files, min(place)::INT AS first_place,
       max(place)::INT AS last_place, field IN (FROM sheet_fields) AS known
FROM header_cells JOIN sheets USING (file_path)
GROUP BY season_code, field, season_files
