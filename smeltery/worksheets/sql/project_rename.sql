SELECT prd_id AS product_id, prd_key AS product_number, prd_nm AS product_name,
    cat_id AS category_id, prd_cost AS cost, prd_line AS product_line,
    prd_start_dt AS start_date, prd_end_dt AS end_date
FROM $silver_products
