SELECT v.prd_id,
    replace(v.prd_key[:5], '-', '_') AS cat_id,
    v.prd_key[7:] AS prd_key,
    v.prd_nm,
    ifnull(v.prd_cost, 0) AS prd_cost,
    ifnull(MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other sales', 'T': 'Touring'}
        [upper(trim(v.prd_line, ' '))], 'N/A') AS prd_line,
    v.prd_start_dt::DATE AS prd_start_dt,
    (lead(v.prd_start_dt) OVER history)::DATE - 1 AS prd_end_dt,
    TIMESTAMP '2026-01-01' AS dwh_create_date
FROM crm_prd_info AS v
WINDOW history AS (
    PARTITION BY upper(rtrim(v.prd_key, ' '))
    ORDER BY v.prd_start_dt NULLS FIRST, v.prd_id NULLS FIRST, v.prd_key NULLS FIRST,
        v.prd_nm NULLS FIRST, v.prd_cost NULLS FIRST, v.prd_line NULLS FIRST
)
