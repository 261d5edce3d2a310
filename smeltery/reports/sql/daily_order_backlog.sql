WITH spans AS MATERIALIZED (
    SELECT upper(rtrim(sls_ord_num, ' ')) AS number, sls_order_dt AS ordered, sls_ship_dt AS shipped,
        sls_sales AS amount
    FROM $silver_sales
    WHERE sls_ship_dt >= sls_order_dt
), days AS (
    SELECT ordered AS day FROM spans UNION SELECT shipped FROM spans
)
SELECT day AS backlog_date,
    count(*) FILTER (day = ordered) AS ordered_lines,
    count(*) FILTER (day = shipped) AS shipped_lines,
    count(*) FILTER (day < shipped) AS open_lines,
    count(DISTINCT number) FILTER (day < shipped) AS open_orders,
    coalesce(sum(amount) FILTER (day < shipped), 0)::BIGINT AS open_amount,
    count(*) FILTER (day < shipped AND day - ordered > 14) AS aged_lines
FROM days JOIN spans ON day BETWEEN ordered AND shipped
GROUP BY day
