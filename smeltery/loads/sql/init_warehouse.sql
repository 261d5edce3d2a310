WITH cleansed AS (
    SELECT table_name, column_no * 2 AS place, column_name,
        CASE WHEN ends_with(column_name, '_dt') THEN 'date'
             WHEN column_name IN ('sls_sales', 'sls_price') THEN 'bigint'
             ELSE data_type END AS data_type
    FROM $declared_columns
    UNION ALL SELECT 'crm_prd_info', 3, 'cat_id', 'string'
    UNION ALL
    SELECT DISTINCT table_name, 99, 'dwh_create_date', 'timestamp_ntz' FROM $declared_columns
)
SELECT 'bronze' AS layer, *, 0::BIGINT AS row_count FROM $declared_columns
UNION ALL
SELECT 'silver', table_name, (row_number() OVER (PARTITION BY table_name ORDER BY place))::INT,
    column_name, data_type, 0
FROM cleansed
