SELECT * REPLACE (
    trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname
)
FROM crm_cust_info
