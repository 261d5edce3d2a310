SELECT *, (DATE '2026-01-01' - last_order_date)::INT AS recency_days,
    total_amount / nullif(order_count, 0) AS amount_per_order,
    rank() OVER (ORDER BY total_amount DESC) AS amount_rank
FROM (
    SELECT customer_key, customer_id,
        count(DISTINCT upper(rtrim(order_number, ' '))) AS order_count,
        count(DISTINCT product_key) AS product_count,
        ifnull(sum(sales_amount), 0)::BIGINT AS total_amount,
        min(order_date) AS first_order_date,
        max(order_date) AS last_order_date
    FROM $dim_customers LEFT JOIN $fact_sales USING (customer_key)
    GROUP BY ALL
)
