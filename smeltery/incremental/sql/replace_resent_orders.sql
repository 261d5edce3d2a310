FROM $latest_order_lines
UNION ALL
SELECT * EXCLUDE (dwh_create_date), NULL
FROM $silver_sales AS loaded
ANTI JOIN crm_sales_delta AS resent
    ON upper(rtrim(resent.sls_ord_num, ' ')) = upper(rtrim(loaded.sls_ord_num, ' '))
