SELECT prd_line,
    ifnull(MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other sales', 'T': 'Touring'}
        [upper(trim(prd_line, ' '))], 'N/A') AS result,
    count(*) AS row_count
FROM crm_prd_info
GROUP BY ALL
