SELECT * EXCLUDE (prd_end_dt), lead(prd_cost) OVER history AS next_cost
FROM crm_prd_info
WINDOW history AS (
    PARTITION BY upper(rtrim(prd_key, ' '))
    ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_key NULLS FIRST, prd_nm NULLS FIRST,
        prd_cost NULLS FIRST, prd_line NULLS FIRST
)
