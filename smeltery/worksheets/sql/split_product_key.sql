SELECT * REPLACE (v.prd_key[7:] AS prd_key), replace(v.prd_key[:5], '-', '_') AS cat_id
FROM crm_prd_info AS v
