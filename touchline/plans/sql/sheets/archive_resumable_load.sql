SELECT file_path, fetched_at::DATE AS load_day, count(l.file_path) AS rows_loaded,
       coalesce(sum(fthg + ftag), 0)::BIGINT AS goals
FROM sheet_files LEFT JOIN typed_lines l USING (file_path)
GROUP BY ALL
