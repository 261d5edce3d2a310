FROM crm_prd_info UNION ALL SELECT * EXCLUDE (extracted_at) FROM crm_prd_delta
