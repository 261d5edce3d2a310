WITH visits AS (
    SELECT sls_cust_id, sls_order_dt,
        date_trunc('month', min(sls_order_dt) OVER (PARTITION BY sls_cust_id))::DATE AS cohort_month
    FROM $silver_sales
    WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
)
SELECT *, active_customers / cohort_size AS retention
FROM (
    SELECT cohort_month, date_diff('month', cohort_month, sls_order_dt)::INT AS months_since,
        count(DISTINCT sls_cust_id) AS active_customers
    FROM visits
    GROUP BY ALL
)
JOIN (SELECT cohort_month, count(DISTINCT sls_cust_id) AS cohort_size FROM visits GROUP BY ALL)
    USING (cohort_month)
