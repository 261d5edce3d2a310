SELECT crm_gender, erp_gender, count(*) AS match_count,
    list_sort([crm_gender, erp_gender]) = ['Female', 'Male'] AS is_conflict,
    (row_number() OVER (ORDER BY crm_gender, erp_gender))::INT AS sort_no
FROM $gender_matches
GROUP BY crm_gender, erp_gender
