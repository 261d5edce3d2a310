SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_ship_dt, sls_due_dt,
    (sls_ship_dt < sls_order_dt) IS TRUE AS shipped_early,
    (sls_due_dt < sls_order_dt) IS TRUE AS due_early
FROM $silver_sales
WHERE shipped_early OR due_early
