SELECT DISTINCT file_path, coalesce(division_name, l.division) AS division, l.division AS code
FROM text_lines l LEFT JOIN division_names USING (division)
