WITH crm_sales_details AS (FROM crm_sales_delta)
SELECT * RENAME (
    ordered AS clean_sls_order_dt, shipped AS clean_sls_ship_dt, due AS clean_sls_due_dt,
    amount AS clean_sls_sales, unit_price AS clean_sls_price
)
FROM $repaired_lines
