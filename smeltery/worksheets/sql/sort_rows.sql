SELECT cst_id, cst_firstname, cst_lastname
FROM $silver_customers
ORDER BY upper(cst_lastname) NULLS FIRST, upper(cst_firstname) NULLS FIRST, cst_id
