SELECT cst_marital_status,
    ifnull(MAP {'S': 'Single', 'M': 'Married'}[upper(trim(cst_marital_status, ' '))], 'n/a')
        AS result,
    count(*) AS row_count
FROM crm_cust_info
GROUP BY ALL
