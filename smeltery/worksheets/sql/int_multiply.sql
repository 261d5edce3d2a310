SELECT sls_quantity, sls_price, sls_quantity::BIGINT * sls_price AS result, count(*) AS row_count
FROM crm_sales_details
GROUP BY ALL
