SELECT prd_key, replace(prd_key, '-', '_') AS result, count(*) AS row_count
FROM crm_prd_info
GROUP BY ALL
