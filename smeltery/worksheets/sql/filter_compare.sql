FROM crm_sales_details
WHERE NOT (sls_sales > 0 AND sls_sales = sls_quantity * abs(sls_price::BIGINT))
