SELECT 'dim_customers' AS missing_from, *
FROM $fact_sales ANTI JOIN $dim_customers USING (customer_key)
UNION ALL
SELECT 'dim_products', *
FROM $fact_sales ANTI JOIN $dim_products USING (product_key)
