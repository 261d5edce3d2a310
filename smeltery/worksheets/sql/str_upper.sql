SELECT cntry, upper(cntry) AS result, count(*) AS row_count
FROM erp_loc_a101
GROUP BY ALL
