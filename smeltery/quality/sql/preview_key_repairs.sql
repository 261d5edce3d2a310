SELECT *, count(*) AS row_count
FROM (
    SELECT 'crm_prd_info', prd_key, prd_key[7:], replace(prd_key[:5], '-', '_') FROM crm_prd_info
    UNION ALL SELECT 'erp_cust_az12', raw_cid, cid, NULL FROM $traced_demographics
    UNION ALL SELECT 'erp_loc_a101', raw_cid, cid, NULL FROM $traced_locations
) AS repairs (table_name, raw_key, clean_key, cat_id)
WHERE raw_key IS NOT NULL
GROUP BY ALL
