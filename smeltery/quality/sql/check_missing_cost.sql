SELECT prd_id, prd_key, prd_start_dt, 0 AS replacement_cost FROM crm_prd_info WHERE prd_cost IS NULL
