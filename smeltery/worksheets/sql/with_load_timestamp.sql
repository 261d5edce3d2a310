SELECT *, TIMESTAMP '2026-04-01' AS dwh_create_date FROM crm_sales_delta
