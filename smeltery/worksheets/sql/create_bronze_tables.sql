SELECT created.* REPLACE (bronze_rows AS row_count)
FROM $init_warehouse AS created
JOIN $load_silver USING (table_name)
WHERE layer = 'bronze'
