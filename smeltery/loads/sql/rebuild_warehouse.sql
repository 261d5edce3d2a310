WITH crm_cust_info AS (FROM $bronze_customers),
    crm_prd_info AS (FROM $bronze_products),
    crm_sales_details AS (FROM $bronze_sales),
    erp_cust_az12 AS (FROM $bronze_demographics),
    erp_loc_a101 AS (FROM $bronze_locations),
    erp_px_cat_g1v2 AS (FROM $bronze_categories)
SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount,
    quantity, price, customer_number, country, gender, birthdate, product_number, category
FROM $star_sales
