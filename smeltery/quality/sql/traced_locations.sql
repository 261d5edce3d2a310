-- Cleansed locations that still carry their raw values.
WITH delivered AS (FROM erp_loc_a101)
FROM (
    WITH erp_loc_a101 AS (SELECT *, cid AS raw_cid, cntry AS raw_cntry FROM delivered)
    FROM $silver_locations
)
