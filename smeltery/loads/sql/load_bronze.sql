SELECT file_path, split_part(file_path, '/', 1) AS target_table,
    count(table_name) AS data_lines,
    count(reason) AS bad_lines,
    count(*) FILTER (reason IS NULL AND NOT file_refused) AS loaded_rows
FROM (SELECT DISTINCT file_path FROM extract_lines)
LEFT JOIN $validated_lines USING (file_path)
WHERE contains(file_path, '/') AND target_table IN (SELECT table_name FROM $declared_columns)
GROUP BY ALL
