SELECT column_name, raw_value,
    CASE WHEN ifnull(raw_value, 0) = 0 THEN 'missing'
         WHEN length(raw_value::TEXT) <> 8 THEN 'wrong_length'
         WHEN clean_date IS NULL THEN 'impossible'
         ELSE 'valid' END AS verdict,
    clean_date, count(*) AS row_count
FROM (
    SELECT unnest(['sls_order_dt', 'sls_ship_dt', 'sls_due_dt']) AS column_name,
        unnest([sls_order_dt, sls_ship_dt, sls_due_dt]) AS raw_value,
        unnest([ordered, shipped, due]) AS clean_date
    FROM $repaired_lines
)
GROUP BY ALL
