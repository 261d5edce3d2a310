SELECT sls_sales, sls_quantity,
    sls_sales::BIGINT // nullif(sls_quantity, 0) AS result,
    count(*) AS row_count
FROM crm_sales_details
GROUP BY ALL
