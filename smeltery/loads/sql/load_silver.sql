SELECT *, TIMESTAMP '2026-01-01' AS load_time
FROM (VALUES
    ('crm_cust_info',
        (SELECT count(*) FROM crm_cust_info), (SELECT count(*) FROM $silver_customers)),
    ('crm_prd_info', (SELECT count(*) FROM crm_prd_info), (SELECT count(*) FROM $silver_products)),
    ('crm_sales_details',
        (SELECT count(*) FROM crm_sales_details), (SELECT count(*) FROM $silver_sales)),
    ('erp_cust_az12',
        (SELECT count(*) FROM erp_cust_az12), (SELECT count(*) FROM $silver_demographics)),
    ('erp_loc_a101', (SELECT count(*) FROM erp_loc_a101), (SELECT count(*) FROM $silver_locations)),
    ('erp_px_cat_g1v2',
        (SELECT count(*) FROM erp_px_cat_g1v2), (SELECT count(*) FROM $silver_categories))
) AS sizes (table_name, bronze_rows, silver_rows)
