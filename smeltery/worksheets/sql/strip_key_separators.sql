SELECT raw_cid AS cid, home.cid AS result, count(*) AS row_count
FROM $traced_locations AS home
GROUP BY ALL
