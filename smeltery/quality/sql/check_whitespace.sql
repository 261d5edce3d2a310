SELECT *
FROM (
    SELECT 'crm_cust_info', 'cst_lastname', cst_id, cst_lastname FROM crm_cust_info
    UNION ALL SELECT 'crm_cust_info', 'cst_key', cst_id, cst_key FROM crm_cust_info
    UNION ALL SELECT 'crm_prd_info', 'prd_nm', prd_id, prd_nm FROM crm_prd_info
) AS cells (table_name, column_name, record_id, raw_value)
WHERE regexp_matches(raw_value, '^ +[^ ]')
