WITH months AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month,
        count(DISTINCT upper(rtrim(order_number, ' '))) AS order_count,
        count(DISTINCT customer_key) AS customer_count,
        ifnull(sum(quantity), 0)::BIGINT AS total_quantity,
        ifnull(sum(sales_amount), 0)::BIGINT AS total_amount
    FROM $fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT this.*,
    (sum(this.total_amount) OVER (ORDER BY this.order_month))::BIGINT AS running_amount,
    past.total_amount AS prior_year_amount,
    this.total_amount / nullif(past.total_amount, 0) AS yearly_ratio
FROM months AS this
LEFT JOIN months AS past ON past.order_month + INTERVAL 1 YEAR = this.order_month
