SELECT sls_sales, ifnull(sls_sales, 0) AS result, count(*) AS row_count
FROM crm_sales_details
GROUP BY ALL
