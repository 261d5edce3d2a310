SELECT sls_ord_num, sls_prd_key, sls_order_dt,
    if(sls_order_dt < DATE '2000-01-01', 'too_early', 'future') AS problem
FROM $silver_sales
WHERE sls_order_dt NOT BETWEEN DATE '2000-01-01' AND DATE '2026-01-01'
