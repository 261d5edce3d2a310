SELECT date_trunc('month', order_date)::DATE AS order_month,
    count(*) AS row_count,
    ifnull(sum(sales_amount), 0)::BIGINT AS total_amount,
    ifnull(sum(quantity), 0)::BIGINT AS total_quantity,
    min(order_date) AS first_date,
    max(order_date) AS last_date
FROM $fact_sales
GROUP BY ALL
