SELECT sls_order_dt, ordered AS result, count(*) AS row_count
FROM $repaired_lines
GROUP BY ALL
