WITH texts AS (
    SELECT 'crm_cust_info' AS table_name, COLUMNS(*)::TEXT FROM crm_cust_info
    UNION ALL BY NAME
    SELECT 'crm_prd_info' AS table_name, COLUMNS(*)::TEXT FROM crm_prd_info
    UNION ALL BY NAME
    SELECT 'crm_sales_details' AS table_name, COLUMNS(*)::TEXT FROM crm_sales_details
    UNION ALL BY NAME
    SELECT 'erp_cust_az12' AS table_name, COLUMNS(*)::TEXT FROM erp_cust_az12
    UNION ALL BY NAME
    SELECT 'erp_loc_a101' AS table_name, COLUMNS(*)::TEXT FROM erp_loc_a101
    UNION ALL BY NAME
    SELECT 'erp_px_cat_g1v2' AS table_name, COLUMNS(*)::TEXT FROM erp_px_cat_g1v2
), cells AS (
    SELECT *, true AS present
    FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
)
SELECT table_name, column_name,
    count(present) AS row_count,
    count(present) - count(cell) AS null_count,
    count(DISTINCT upper(rtrim(cell, ' '))) AS distinct_count,
    if(data_type = 'string', count(*) FILTER (cell LIKE ' %' OR cell LIKE '% '), NULL)
        AS padded_count,
    if(data_type = 'string', max(length(rtrim(cell, ' '))), NULL)::INT AS max_length
FROM $declared_columns
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, data_type
