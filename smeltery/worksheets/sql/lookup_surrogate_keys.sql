SELECT line.* EXCLUDE (sls_prd_key, sls_cust_id), product_key, customer_key
FROM crm_sales_delta AS line
LEFT JOIN $dim_products ON upper(rtrim(product_number, ' ')) = upper(rtrim(sls_prd_key, ' '))
LEFT JOIN $dim_customers ON customer_id = sls_cust_id
