SELECT min(v.prd_key) AS prd_key, count(*) AS row_count
FROM crm_prd_info AS v
GROUP BY upper(rtrim(v.prd_key, ' '))
HAVING row_count > 1
