FROM crm_prd_info WHERE NOT regexp_full_match(prd_line, '(?i) *[MRST] *')
