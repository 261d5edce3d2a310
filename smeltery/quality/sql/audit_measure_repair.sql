SELECT sls_ord_num, sls_prd_key, sls_quantity,
    sls_sales AS old_sales, amount AS new_sales, sls_price AS old_price, unit_price AS new_price,
    amount IS DISTINCT FROM sls_sales AS sales_changed,
    unit_price IS DISTINCT FROM sls_price AS price_changed
FROM $repaired_lines
