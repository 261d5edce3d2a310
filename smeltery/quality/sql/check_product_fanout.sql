SELECT upper(rtrim(product_number, ' ')) AS product_number, count(*) AS row_count
FROM $dim_products
GROUP BY 1
HAVING row_count > 1
