WITH crm_sales_details AS (
    FROM crm_sales_delta
), flagged AS (
    SELECT time_bucket(INTERVAL 6 HOURS, extracted_at) - to_hours(unnest([0, 6, 12, 18]))
            AS window_start,
        sls_ord_num IS NULL OR sls_prd_key IS NULL OR sls_cust_id IS NULL AS bad_key,
        ordered IS NULL OR shipped IS NULL OR due IS NULL AS bad_date,
        (sls_quantity > 0 AND sls_price > 0 AND sls_sales = sls_quantity::BIGINT * sls_price)
            IS NOT TRUE AS bad_measure
    FROM $repaired_lines
)
SELECT window_start, count(*) AS line_count,
    count(*) FILTER (bad_key) AS key_faults,
    count(*) FILTER (bad_date) AS date_faults,
    count(*) FILTER (bad_measure) AS measure_faults,
    count(*) FILTER (bad_key OR bad_date OR bad_measure) AS faulty_lines,
    faulty_lines * 20 > line_count AS alert
FROM flagged
GROUP BY window_start
