SELECT *
FROM (VALUES
    ('dim_customers', 10,
        (SELECT count(*) FROM $dim_customers), (SELECT count(*) FROM $silver_customers)),
    ('dim_products', 11,
        (SELECT count(*) FROM $dim_products),
        (SELECT count(*) FROM $silver_products WHERE prd_end_dt IS NULL)),
    ('fact_sales', 9, (SELECT count(*) FROM $fact_sales), (SELECT count(*) FROM $silver_sales))
) AS sizes (view_name, column_count, row_count, source_rows)
