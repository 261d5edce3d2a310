SELECT crm_gender, erp_gender,
    if(crm_gender = 'N/A', erp_gender, crm_gender) AS chosen_gender,
    if(crm_gender = 'N/A', if(erp_gender = 'N/A', 'none', 'erp'), 'crm') AS chosen_from,
    count(DISTINCT cst_id) AS customer_count
FROM $gender_matches
GROUP BY ALL
