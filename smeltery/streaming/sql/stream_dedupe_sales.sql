SELECT DISTINCT * EXCLUDE (extracted_at) FROM crm_sales_delta
