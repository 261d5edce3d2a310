-- Each customer with each of their ERP demographics rows.
SELECT cst_id, cst_gndr AS crm_gender, gen AS erp_gender
FROM $silver_customers
JOIN $silver_demographics ON upper(rtrim(cid, ' ')) = upper(rtrim(cst_key, ' '))
