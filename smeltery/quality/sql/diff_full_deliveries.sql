WITH everything (table_name, key, content, is_old) AS (
    SELECT 'crm_cust_info', cst_id::VARCHAR, to_json(r), true FROM crm_cust_info AS r
    UNION ALL SELECT 'crm_cust_info', cst_id::VARCHAR, to_json(r), false FROM $bronze_customers AS r
    UNION ALL SELECT 'crm_prd_info', prd_id::VARCHAR, to_json(r), true FROM crm_prd_info AS r
    UNION ALL SELECT 'crm_prd_info', prd_id::VARCHAR, to_json(r), false FROM $bronze_products AS r
    UNION ALL SELECT 'crm_sales_details', sls_ord_num, to_json(r), true FROM crm_sales_details AS r
    UNION ALL SELECT 'crm_sales_details', sls_ord_num, to_json(r), false FROM $bronze_sales AS r
    UNION ALL SELECT 'erp_cust_az12', cid, to_json(r), true FROM erp_cust_az12 AS r
    UNION ALL SELECT 'erp_cust_az12', cid, to_json(r), false FROM $bronze_demographics AS r
    UNION ALL SELECT 'erp_loc_a101', cid, to_json(r), true FROM erp_loc_a101 AS r
    UNION ALL SELECT 'erp_loc_a101', cid, to_json(r), false FROM $bronze_locations AS r
    UNION ALL SELECT 'erp_px_cat_g1v2', id, to_json(r), true FROM erp_px_cat_g1v2 AS r
    UNION ALL SELECT 'erp_px_cat_g1v2', id, to_json(r), false FROM $bronze_categories AS r
), copies AS (
    SELECT table_name, upper(rtrim(key, ' ')) AS key_value,
        count(*) FILTER (is_old) AS before, count(*) FILTER (NOT is_old) AS after
    FROM everything GROUP BY table_name, key, content
)
SELECT table_name, key_value,
    CASE WHEN sum(before) = 0 THEN 'inserted' WHEN sum(after) = 0 THEN 'deleted' ELSE 'changed' END
        AS change_kind,
    sum(before)::BIGINT AS old_rows, sum(after)::BIGINT AS new_rows,
    sum(greatest(before - after, 0))::BIGINT AS removed_rows,
    sum(greatest(after - before, 0))::BIGINT AS added_rows
FROM copies
GROUP BY table_name, key_value
HAVING bool_or(before != after)
