SELECT DISTINCT ON (cst_id) *, count(*) OVER (PARTITION BY cst_id) AS row_count
FROM crm_cust_info
ORDER BY cst_create_date NULLS FIRST, cst_key NULLS FIRST, cst_firstname NULLS FIRST,
    cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST
