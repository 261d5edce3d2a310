-- Cleansed demographics that still carry their raw values.
WITH delivered AS (FROM erp_cust_az12)
FROM (
    WITH erp_cust_az12 AS (
        SELECT *, cid AS raw_cid, bdate AS raw_bdate, gen AS raw_gen FROM delivered
    )
    FROM $silver_demographics
)
