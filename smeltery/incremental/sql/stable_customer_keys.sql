WITH ids AS (
    SELECT cst_id, first(extracted_at ORDER BY extracted_at NULLS FIRST) AS arrival
    FROM (FROM crm_cust_info UNION ALL BY NAME FROM crm_cust_delta)
    WHERE cst_id IS NOT NULL
    GROUP BY ALL
)
SELECT cst_id,
    row_number() OVER (ORDER BY arrival NULLS FIRST, cst_id) AS stable_key,
    row_number() OVER (ORDER BY cst_id) AS rebuilt_key,
    arrival IS NOT NULL AS is_new
FROM ids
