SELECT prd_key, prd_key[6:6] AS result, count(*) AS row_count
FROM crm_prd_info
GROUP BY ALL
