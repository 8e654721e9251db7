SELECT file_path, line_no - 1 AS line_no, field AS column_name, cell AS value
FROM file_cells JOIN header_cells USING (file_path, place)
WHERE file_cells.line_no > 1 AND cell IS NOT NULL
  AND file_path IN (SELECT file_path FROM header_cells WHERE field = 'Div')
