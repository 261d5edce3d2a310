SELECT DISTINCT ON (cst_id) * FROM $customer_states ORDER BY extracted_at DESC
