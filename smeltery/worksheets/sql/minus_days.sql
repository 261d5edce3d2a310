SELECT prd_start_dt, prd_start_dt - INTERVAL 1 DAY AS result, count(*) AS row_count
FROM crm_prd_info
GROUP BY ALL
