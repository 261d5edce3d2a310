SELECT *, TIMESTAMP '2026-01-01' AS dwh_create_date FROM erp_px_cat_g1v2
