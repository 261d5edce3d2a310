SELECT column_name, min(spelling) AS raw_value, count(*) AS row_count
FROM (
    SELECT 'cst_gndr' AS column_name, cst_gndr AS spelling FROM crm_cust_info
    UNION ALL SELECT 'cst_marital_status', cst_marital_status FROM crm_cust_info
    UNION ALL SELECT 'maintenance', maintenance FROM erp_px_cat_g1v2
)
GROUP BY column_name, upper(rtrim(spelling, ' '))
