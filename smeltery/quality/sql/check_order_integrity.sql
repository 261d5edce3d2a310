SELECT upper(rtrim(sls_ord_num, ' ')) AS order_number,
    count(*) AS line_count,
    count(DISTINCT sls_cust_id) AS customer_count,
    count(DISTINCT sls_order_dt) AS date_count,
    count(sls_prd_key) - count(DISTINCT upper(rtrim(sls_prd_key, ' '))) AS surplus_lines
FROM $silver_sales
WHERE sls_ord_num IS NOT NULL
GROUP BY 1
HAVING customer_count > 1 OR date_count > 1 OR surplus_lines > 0
