SELECT * EXCLUDE (sls_price), sls_sales::BIGINT // nullif(sls_quantity, 0) AS replacement
FROM crm_sales_details
WHERE sls_price IS NULL
