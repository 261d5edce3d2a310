WITH products AS (
    SELECT upper(rtrim(product_number, ' ')) AS number, list(product_key) AS keys
    FROM $dim_products GROUP BY ALL
), customers AS (
    SELECT customer_id, list(customer_key) AS keys FROM $dim_customers GROUP BY ALL
)
SELECT sls_ord_num AS order_number,
    if(len(products.keys) = 1, products.keys[1], NULL) AS product_key,
    if(len(customers.keys) = 1, customers.keys[1], NULL) AS customer_key,
    sls_order_dt AS order_date, sls_ship_dt AS shipping_date, sls_due_dt AS due_date,
    sls_sales AS sales_amount, sls_quantity AS quantity, sls_price AS price,
    CASE
        WHEN order_number IS NULL THEN 'no_order_number'
        WHEN products.keys IS NULL OR customers.keys IS NULL THEN 'unknown_key'
        WHEN product_key IS NULL OR customer_key IS NULL THEN 'ambiguous_key'
        WHEN order_date IS NULL OR shipping_date < order_date OR due_date < order_date THEN 'bad_date'
        WHEN quantity > 0 AND price > 0 AND sales_amount = quantity * price THEN 'certified'
        ELSE 'bad_measure'
    END AS verdict
FROM $silver_sales
LEFT JOIN products ON number = upper(rtrim(sls_prd_key, ' '))
LEFT JOIN customers ON customer_id = sls_cust_id
