SELECT upper(rtrim(number, ' ')) AS customer_number,
    count(crm) AS crm_rows, count(person) AS demographic_rows, count(home) AS location_rows
FROM (
    SELECT cst_key AS number, 1 AS crm FROM $silver_customers
    UNION ALL BY NAME SELECT cid AS number, 1 AS person FROM $silver_demographics
    UNION ALL BY NAME SELECT cid AS number, 1 AS home FROM $silver_locations
)
WHERE number IS NOT NULL
GROUP BY 1
HAVING [crm_rows, demographic_rows, location_rows] <> [1, 1, 1]
