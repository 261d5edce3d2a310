WITH initial AS (
    SELECT * EXCLUDE (dwh_create_date) FROM $silver_customers
), latest AS (
    SELECT * EXCLUDE (extracted_at) FROM $stream_latest_customers
), changes AS (
    FROM latest EXCEPT FROM initial
)
SELECT *, if(cst_id IN (SELECT cst_id FROM initial), 'updated', 'inserted') AS outcome FROM changes
UNION ALL
SELECT *, 'unchanged' FROM initial ANTI JOIN changes USING (cst_id)
