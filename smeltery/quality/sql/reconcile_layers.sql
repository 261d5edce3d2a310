SELECT early.*, late.* EXCLUDE (order_month)
FROM (
    SELECT date_trunc('month', ordered)::DATE AS order_month, count(*) AS line_count,
        ifnull(sum(sls_sales), 0)::BIGINT AS bronze_amount,
        ifnull(sum(amount), 0)::BIGINT AS silver_amount
    FROM $repaired_lines
    GROUP BY ALL
) AS early
JOIN (
    SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS gold_rows,
        ifnull(sum(sales_amount), 0)::BIGINT AS gold_amount,
        ifnull(sum(sales_amount) FILTER (product_key + customer_key IS NULL), 0)::BIGINT
            AS orphan_amount
    FROM $fact_sales
    GROUP BY ALL
) AS late ON early.order_month IS NOT DISTINCT FROM late.order_month
