SELECT cst_firstname, trim(cst_firstname, ' ') AS result, count(*) AS row_count
FROM crm_cust_info
GROUP BY ALL
