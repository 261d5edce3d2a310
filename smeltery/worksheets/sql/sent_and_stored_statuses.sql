-- The marital status of each feed record beside that of its silver customer.
SELECT cst_id,
    ifnull(MAP {'S': 'Single', 'M': 'Married'}[upper(trim(record.cst_marital_status, ' '))], 'n/a')
        AS sent,
    customer.cst_marital_status AS stored
FROM crm_cust_delta AS record
JOIN $silver_customers AS customer USING (cst_id)
