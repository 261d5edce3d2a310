SELECT sls_ord_num, sls_prd_key, sls_cust_id, extracted_at,
    if(first_seen <= extracted_at + INTERVAL 168 HOURS, first_seen, NULL) AS customer_seen_at,
    CASE WHEN customer_seen_at <= extracted_at THEN 'ready'
         WHEN customer_seen_at > extracted_at THEN 'waited'
         ELSE 'orphan' END AS status
FROM (FROM crm_sales_delta ANTI JOIN crm_cust_info ON cst_id = sls_cust_id)
LEFT JOIN (SELECT cst_id, min(extracted_at) AS first_seen FROM crm_cust_delta GROUP BY ALL)
    ON cst_id = sls_cust_id
WHERE sls_cust_id IS NOT NULL
