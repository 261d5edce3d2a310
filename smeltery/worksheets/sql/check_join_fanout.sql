SELECT upper(rtrim(customer_number, ' ')) AS cst_key, count(*) AS row_count
FROM $dim_customers
GROUP BY ALL
HAVING row_count > 1
