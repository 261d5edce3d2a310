SELECT min(prd_line) AS raw_value, count(*) AS row_count
FROM crm_prd_delta
GROUP BY upper(rtrim(prd_line, ' '))
