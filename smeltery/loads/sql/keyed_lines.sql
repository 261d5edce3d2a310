-- Cleansed order lines with the surrogate keys of their products and customers.
SELECT line.*, product_key, customer_key
FROM $silver_sales AS line
LEFT JOIN $dim_products ON upper(rtrim(product_number, ' ')) = upper(rtrim(sls_prd_key, ' '))
LEFT JOIN $dim_customers ON customer_id = sls_cust_id
