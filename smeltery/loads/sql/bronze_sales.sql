SELECT f[1] AS sls_ord_num, f[2] AS sls_prd_key, f[3]::BIGINT AS sls_cust_id,
    f[4]::INT AS sls_order_dt, f[5]::INT AS sls_ship_dt, f[6]::INT AS sls_due_dt,
    f[7]::INT AS sls_sales, f[8]::INT AS sls_quantity, f[9]::INT AS sls_price
FROM $accepted_lines
WHERE table_name = 'crm_sales_details'
