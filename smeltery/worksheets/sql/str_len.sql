SELECT sls_prd_key, length(rtrim(sls_prd_key, ' '))::INT AS result, count(*) AS row_count
FROM crm_sales_details
GROUP BY ALL
