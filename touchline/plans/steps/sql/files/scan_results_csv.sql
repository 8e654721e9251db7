SELECT * EXCLUDE (file_path, season) FROM typed_lines SEMI JOIN complete_sheets USING (file_path)
