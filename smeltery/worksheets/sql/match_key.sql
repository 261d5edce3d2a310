SELECT cst_key, upper(rtrim(cst_key, ' ')) AS result, count(*) AS row_count
FROM crm_cust_info
GROUP BY ALL
