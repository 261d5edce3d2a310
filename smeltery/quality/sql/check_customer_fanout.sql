SELECT *, demographic_rows * location_rows AS matched_rows,
    greatest(demographic_rows, 1) * greatest(location_rows, 1) AS dimension_rows
FROM (
    SELECT cst_id,
        (SELECT count(*) FROM $silver_demographics
         WHERE upper(rtrim(cid, ' ')) = upper(rtrim(cst_key, ' '))) AS demographic_rows,
        (SELECT count(*) FROM $silver_locations
         WHERE upper(rtrim(cid, ' ')) = upper(rtrim(cst_key, ' '))) AS location_rows
    FROM $silver_customers
)
WHERE dimension_rows > 1
