SELECT sls_order_dt AS order_date, count(*) AS line_count,
    ifnull(sum(sls_quantity), 0)::BIGINT AS total_quantity,
    ifnull(sum(sls_sales), 0)::BIGINT AS total_amount
FROM $latest_order_lines
GROUP BY ALL
