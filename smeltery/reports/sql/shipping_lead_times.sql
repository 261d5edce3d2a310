SELECT order_month, len(waits) AS line_count, list_avg(waits) AS mean_days,
    waits[(line_count * 50 + 99) // 100]::INT AS median_days,
    waits[(line_count * 95 + 99) // 100]::INT AS p95_days,
    waits[-1]::INT AS max_days,
    shipped_after_due
FROM (
    SELECT date_trunc('month', sls_order_dt)::DATE AS order_month,
        list_sort(list(sls_ship_dt - sls_order_dt)) AS waits,
        count(*) FILTER (sls_ship_dt > sls_due_dt) AS shipped_after_due
    FROM $silver_sales
    WHERE sls_ship_dt >= sls_order_dt
    GROUP BY ALL
)
