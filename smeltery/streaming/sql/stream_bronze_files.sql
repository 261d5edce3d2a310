SELECT file_path, target_table, data_lines - bad_lines AS loaded_rows, bad_lines,
    bad_lines > 10 AS over_limit
FROM $load_bronze
