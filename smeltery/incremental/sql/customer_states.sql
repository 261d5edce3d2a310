-- One cleansed feed record per customer and time: the silver rules with both as the id.
WITH crm_cust_info AS (
    SELECT * REPLACE ({'id': cst_id, 'time': extracted_at} AS cst_id)
    FROM crm_cust_delta
    WHERE crm_cust_delta.cst_id IS NOT NULL
)
SELECT * EXCLUDE (dwh_create_date) REPLACE (cst_id.id AS cst_id) FROM $silver_customers
