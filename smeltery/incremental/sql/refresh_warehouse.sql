-- The star over raw tables into which the whole feeds have been merged.
WITH records AS (
    SELECT DISTINCT ON (cst_id) * EXCLUDE (extracted_at)
    FROM crm_cust_delta
    WHERE cst_id IS NOT NULL
    ORDER BY extracted_at DESC, cst_create_date NULLS FIRST, cst_key NULLS FIRST,
        cst_firstname NULLS FIRST, cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST,
        cst_gndr NULLS FIRST
), versions AS (
    SELECT DISTINCT ON (prd_id) * EXCLUDE (extracted_at)
    FROM crm_prd_delta
    WHERE prd_id IS NOT NULL
    ORDER BY extracted_at DESC, prd_start_dt NULLS FIRST, prd_key NULLS FIRST, prd_nm NULLS FIRST,
        prd_cost NULLS FIRST, prd_line NULLS FIRST
), resent AS (
    SELECT * EXCLUDE (extracted_at)
    FROM crm_sales_delta
    QUALIFY sls_ord_num IS NULL
        OR extracted_at = max(extracted_at) OVER (PARTITION BY upper(rtrim(sls_ord_num, ' ')))
), merged_customers AS (
    FROM records UNION ALL FROM crm_cust_info ANTI JOIN records USING (cst_id)
), merged_products AS (
    FROM versions UNION ALL FROM crm_prd_info ANTI JOIN versions USING (prd_id)
), merged_lines AS (
    FROM resent
    UNION ALL
    FROM crm_sales_details AS loaded
    ANTI JOIN resent ON upper(rtrim(resent.sls_ord_num, ' ')) = upper(rtrim(loaded.sls_ord_num, ' '))
)
FROM (
    WITH crm_cust_info AS (FROM merged_customers),
        crm_prd_info AS (FROM merged_products),
        crm_sales_details AS (FROM merged_lines)
    SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date,
        sales_amount, quantity, price, customer_id, last_name, marital_status, country,
        product_number, category, cost
    FROM $star_sales
)
