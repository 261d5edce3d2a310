SELECT min(line.sls_prd_key) AS sls_prd_key, count(*) AS row_count
FROM crm_sales_details AS line
GROUP BY upper(rtrim(line.sls_prd_key, ' '))
