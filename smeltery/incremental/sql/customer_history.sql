WITH states AS (
    SELECT *, [
        upper(rtrim(text, ' '))
        FOR text IN [cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr]
    ] AS folded
    FROM (FROM $silver_customers UNION ALL BY NAME FROM $customer_states)
), openings AS (
    FROM states
    QUALIFY folded IS DISTINCT FROM
        lag(folded) OVER (PARTITION BY cst_id ORDER BY extracted_at NULLS FIRST)
)
SELECT cst_id, (row_number() OVER life)::INT AS version_no,
    cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
    extracted_at AS valid_from, lead(extracted_at) OVER life AS valid_to
FROM openings
WINDOW life AS (PARTITION BY cst_id ORDER BY extracted_at NULLS FIRST)
