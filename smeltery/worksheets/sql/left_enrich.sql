SELECT * EXCLUDE (id, dwh_create_date)
FROM $silver_products
LEFT JOIN erp_px_cat_g1v2 ON upper(rtrim(id, ' ')) = upper(rtrim(cat_id, ' '))
