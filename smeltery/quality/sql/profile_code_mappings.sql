SELECT column_name, min(spelling) AS raw_value, first(clean ORDER BY spelling) AS clean_value,
    count(*) AS row_count
FROM (
    SELECT 'gen' AS column_name, raw_gen AS spelling, gen AS clean FROM $traced_demographics
    UNION ALL SELECT 'cntry', raw_cntry, cntry FROM $traced_locations
)
GROUP BY column_name, upper(rtrim(spelling, ' '))
