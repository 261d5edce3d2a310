SELECT f[1]::BIGINT AS cst_id, f[2] AS cst_key, f[3] AS cst_firstname, f[4] AS cst_lastname,
    f[5] AS cst_marital_status, f[6] AS cst_gndr, f[7]::DATE AS cst_create_date
FROM $accepted_lines
WHERE table_name = 'crm_cust_info'
