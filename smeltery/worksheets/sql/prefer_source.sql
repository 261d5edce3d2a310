SELECT cst_gndr, gen, coalesce(nullif(cst_gndr, 'N/A'), gen, 'n/a') AS result, count(*) AS row_count
FROM $customer_sources
GROUP BY ALL
