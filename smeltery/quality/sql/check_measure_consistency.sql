SELECT sls_ord_num, sls_prd_key, sls_sales, sls_quantity, sls_price,
    CASE WHEN sls_sales + sls_quantity + sls_price IS NULL THEN 'missing'
         WHEN least(sls_sales, sls_quantity, sls_price) <= 0 THEN 'not_positive'
         WHEN sls_sales <> sls_quantity * sls_price THEN 'mismatch' END AS problem
FROM $silver_sales
WHERE problem IS NOT NULL
