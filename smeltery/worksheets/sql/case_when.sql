SELECT
    CASE WHEN sls_sales IS NULL THEN 'missing'
         WHEN sls_sales <= 0 THEN 'not_positive'
         WHEN sls_sales <> amount THEN 'mismatch'
         ELSE 'none' END AS trouble,
    count(*) AS row_count
FROM $repaired_lines
GROUP BY ALL
