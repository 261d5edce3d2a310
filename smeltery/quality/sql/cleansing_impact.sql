WITH ruled (table_name, column_names) AS (
    VALUES
        ('crm_sales_details',
            ['sls_order_dt', 'sls_ship_dt', 'sls_due_dt', 'sls_sales', 'sls_price']),
        ('crm_prd_info', ['prd_cost', 'prd_line']),
        ('erp_cust_az12', ['cid', 'bdate', 'gen']),
        ('erp_loc_a101', ['cid', 'cntry'])
), compared (table_name, olds, news) AS (
    SELECT 'crm_sales_details',
        [sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_price]::TEXT[],
        [strftime(d, '%Y%m%d') FOR d IN [ordered, shipped, due]] || [amount, unit_price]::TEXT[]
    FROM $repaired_lines
    UNION ALL
    SELECT 'crm_prd_info', [prd_cost::TEXT, prd_line],
        [ifnull(prd_cost, 0)::TEXT,
         ifnull(MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other sales', 'T': 'Touring'}
             [upper(trim(prd_line, ' '))], 'N/A')]
    FROM crm_prd_info
    UNION ALL
    SELECT 'erp_cust_az12', [raw_cid, raw_bdate::TEXT, raw_gen], [cid, bdate::TEXT, gen]
    FROM $traced_demographics
    UNION ALL
    SELECT 'erp_loc_a101', [raw_cid, raw_cntry], [cid, cntry] FROM $traced_locations
)
SELECT table_name, column_name,
    count(olds) FILTER (olds[place] IS NOT DISTINCT FROM news[place]) AS kept_rows,
    count(*) FILTER (olds[place] <> news[place]) AS changed_rows,
    count(olds[place]) FILTER (news[place] IS NULL) AS erased_rows,
    count(news[place]) FILTER (olds[place] IS NULL) AS filled_rows
FROM (
    SELECT table_name, unnest(column_names) AS column_name,
        generate_subscripts(column_names, 1) AS place
    FROM ruled
)
LEFT JOIN compared USING (table_name)
GROUP BY ALL
