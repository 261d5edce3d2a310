SELECT prd_start_dt, prd_start_dt::DATE AS result, count(*) AS row_count
FROM crm_prd_info
GROUP BY ALL
