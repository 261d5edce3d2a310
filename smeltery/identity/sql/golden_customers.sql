SELECT DISTINCT ON (customer_id) *, count(*) OVER (PARTITION BY customer_id) AS candidate_rows
FROM $dim_customers
ORDER BY
    if(trim(country, ' ') <> '', 1, 0) + if(gender IN ('Female', 'Male'), 1, 0)
        + if(birthdate IS NULL, 0, 1) DESC,
    customer_key
