WITH latest AS (
    SELECT DISTINCT ON (prd_id) * EXCLUDE (extracted_at)
    FROM crm_prd_delta
    WHERE prd_id IS NOT NULL
    ORDER BY extracted_at DESC, prd_start_dt NULLS FIRST, prd_key NULLS FIRST, prd_nm NULLS FIRST,
        prd_cost NULLS FIRST, prd_line NULLS FIRST
), merged AS (
    FROM latest UNION ALL FROM crm_prd_info ANTI JOIN latest USING (prd_id)
)
SELECT * EXCLUDE (dwh_create_date) FROM (WITH crm_prd_info AS (FROM merged) FROM $silver_products)
