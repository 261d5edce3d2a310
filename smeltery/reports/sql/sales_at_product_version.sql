SELECT DISTINCT ON (line_id) sls_ord_num, sls_prd_key, sls_order_dt, sls_quantity, sls_sales,
    prd_id, prd_start_dt, prd_cost, sls_sales - sls_quantity::BIGINT * prd_cost AS margin
FROM (SELECT *, row_number() OVER () AS line_id FROM $silver_sales)
LEFT JOIN $silver_products
    ON upper(rtrim(prd_key, ' ')) = upper(rtrim(sls_prd_key, ' ')) AND prd_start_dt <= sls_order_dt
ORDER BY prd_start_dt DESC, prd_id DESC NULLS LAST, prd_cost DESC
