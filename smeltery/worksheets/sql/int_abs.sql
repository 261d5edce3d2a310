SELECT sls_price, abs(sls_price::BIGINT) AS result, count(*) AS row_count
FROM crm_sales_details
GROUP BY ALL
