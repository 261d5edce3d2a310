SELECT records, count(*) AS row_count
FROM (SELECT count(*) AS records FROM crm_cust_info GROUP BY cst_id)
GROUP BY ALL
