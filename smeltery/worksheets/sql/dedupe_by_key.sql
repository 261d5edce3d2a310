SELECT DISTINCT ON (cst_id) *
FROM crm_cust_info
WHERE cst_id IS NOT NULL
ORDER BY cst_create_date DESC, cst_key DESC, cst_firstname DESC, cst_lastname DESC,
    cst_marital_status DESC, cst_gndr DESC
