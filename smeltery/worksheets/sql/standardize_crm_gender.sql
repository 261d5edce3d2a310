SELECT cst_gndr,
    ifnull(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(cst_gndr, ' '))], 'N/A') AS result,
    count(*) AS row_count
FROM crm_cust_info
GROUP BY ALL
