-- Every raw order line beside its cleansed values.
SELECT *,
    if(sls_order_dt BETWEEN 1e7 AND 99999999,
        try_strptime(sls_order_dt::TEXT, '%Y%m%d')::DATE, NULL) AS ordered,
    if(sls_ship_dt BETWEEN 1e7 AND 99999999,
        try_strptime(sls_ship_dt::TEXT, '%Y%m%d')::DATE, NULL) AS shipped,
    if(sls_due_dt BETWEEN 1e7 AND 99999999,
        try_strptime(sls_due_dt::TEXT, '%Y%m%d')::DATE, NULL) AS due,
    ifnull(sls_quantity * abs(sls_price::BIGINT), if(sls_sales > 0, sls_sales, NULL)) AS amount,
    if(sls_price > 0, sls_price, sls_sales::BIGINT // nullif(sls_quantity, 0)) AS unit_price
FROM crm_sales_details
