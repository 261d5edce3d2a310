SELECT *
FROM erp_px_cat_g1v2
WHERE list_bool_or([regexp_matches(text, '^ +[^ ]') FOR text IN [cat, subcat, maintenance]])
