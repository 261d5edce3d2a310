-- The columns of the six raw tables, as the extracts themselves declare them.
SELECT DISTINCT
    table_name,
    ordinal_position::INT AS column_no,
    column_name,
    MAP {'VARCHAR': 'string', 'INTEGER': 'int', 'BIGINT': 'bigint', 'DATE': 'date',
         'TIMESTAMP': 'timestamp_ntz'}[data_type] AS data_type
FROM information_schema.columns
WHERE table_name IN ('crm_cust_info', 'crm_prd_info', 'crm_sales_details',
                     'erp_cust_az12', 'erp_loc_a101', 'erp_px_cat_g1v2')
