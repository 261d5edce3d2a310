SELECT prd_cost, ifnull(prd_cost, 0) AS result, count(*) AS row_count
FROM crm_prd_info
GROUP BY ALL
