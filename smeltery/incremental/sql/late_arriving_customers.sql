WITH unknown_buyers AS (
    SELECT sls_cust_id AS customer_id, count(*) AS line_count, min(sls_order_dt) AS first_order_date
    FROM $silver_sales ANTI JOIN crm_cust_info ON cst_id = sls_cust_id
    WHERE sls_cust_id IS NOT NULL
    GROUP BY ALL
), first_records AS (
    SELECT DISTINCT ON (cst_id)
        cst_id AS customer_id, extracted_at AS resolved_at, cst_key AS customer_number
    FROM crm_cust_delta
    ORDER BY extracted_at, cst_key NULLS LAST
)
FROM unknown_buyers LEFT JOIN first_records USING (customer_id)
