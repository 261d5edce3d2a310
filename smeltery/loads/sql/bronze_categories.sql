SELECT f[1] AS id, f[2] AS cat, f[3] AS subcat, f[4] AS maintenance
FROM $accepted_lines
WHERE table_name = 'erp_px_cat_g1v2'
