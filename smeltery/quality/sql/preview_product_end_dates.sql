SELECT prd_id, prd_key, prd_start_dt, prd_end_dt,
    lead(prd_start_dt) OVER history - INTERVAL 24 HOURS AS derived_end,
    (prd_end_dt >= lead(prd_start_dt) OVER history) IS TRUE AS overlaps_next,
    (prd_end_dt < prd_start_dt) IS TRUE AS ends_before_start
FROM crm_prd_info
WINDOW history AS (
    PARTITION BY upper(rtrim(prd_key, ' '))
    ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_key NULLS FIRST, prd_nm NULLS FIRST,
        prd_cost NULLS FIRST, prd_line NULLS FIRST, prd_end_dt NULLS FIRST
)
