SELECT product_key, product_number, category,
    count(DISTINCT upper(rtrim(order_number, ' '))) AS order_count,
    count(DISTINCT customer_key) AS customer_count,
    ifnull(sum(quantity), 0)::BIGINT AS total_quantity,
    ifnull(sum(sales_amount), 0)::BIGINT AS total_amount,
    total_amount - total_quantity * cost AS margin,
    total_amount / nullif(total_quantity, 0) AS average_price,
    max(order_date) AS last_order_date
FROM $dim_products LEFT JOIN $fact_sales USING (product_key)
GROUP BY product_key, product_number, category, cost
