FROM crm_cust_delta
WHERE list_bool_or([' ' IN (text[1], text[-1]) FOR text IN [cst_key, cst_firstname, cst_lastname]])
