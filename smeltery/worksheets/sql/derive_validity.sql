SELECT * REPLACE (
    v.prd_start_dt::DATE AS prd_start_dt,
    (lead(v.prd_start_dt) OVER history)::DATE - 1 AS prd_end_dt
)
FROM crm_prd_info AS v
WINDOW history AS (
    PARTITION BY upper(rtrim(prd_key, ' '))
    ORDER BY v.prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_key NULLS FIRST,
        prd_nm NULLS FIRST, prd_cost NULLS FIRST, prd_line NULLS FIRST
)
