SELECT *
FROM $fact_sales
LEFT JOIN $dim_customers USING (customer_key)
LEFT JOIN $dim_products USING (product_key)
