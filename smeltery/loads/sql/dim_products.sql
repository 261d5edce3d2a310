SELECT row_number() OVER numbering AS product_key,
    prd_id AS product_id, prd_key AS product_number, prd_nm AS product_name, cat_id AS category_id,
    cat AS category, subcat AS subcategory, maintenance, prd_cost AS cost, prd_line AS product_line,
    prd_start_dt AS start_date
FROM (SELECT * FROM $silver_products WHERE prd_end_dt IS NULL)
LEFT JOIN $silver_categories ON upper(rtrim(id, ' ')) = upper(rtrim(cat_id, ' '))
WINDOW numbering AS (
    ORDER BY prd_start_dt NULLS FIRST, upper(rtrim(prd_key, ' ')) NULLS FIRST, prd_id NULLS FIRST,
        prd_key NULLS FIRST, prd_nm NULLS FIRST, cat_id NULLS FIRST, cat NULLS FIRST,
        subcat NULLS FIRST, maintenance NULLS FIRST, prd_cost, prd_line
)
