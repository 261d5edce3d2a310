SELECT raw_cntry AS cntry, home.cntry AS result, count(*) AS row_count
FROM $traced_locations AS home
GROUP BY ALL
