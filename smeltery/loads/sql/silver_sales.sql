SELECT * EXCLUDE (ordered, shipped, due, amount, unit_price) REPLACE (
        ordered AS sls_order_dt, shipped AS sls_ship_dt, due AS sls_due_dt,
        amount AS sls_sales, unit_price AS sls_price
    ),
    TIMESTAMP '2026-01-01' AS dwh_create_date
FROM $repaired_lines
