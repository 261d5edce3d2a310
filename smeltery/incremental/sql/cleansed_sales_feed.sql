-- The order feed under the silver rules, keeping extracted_at.
WITH crm_sales_details AS (FROM crm_sales_delta)
SELECT * EXCLUDE (dwh_create_date) FROM $silver_sales
