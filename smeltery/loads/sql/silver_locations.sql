SELECT * REPLACE (
        replace(cid, '-', '') AS cid,
        ifnull(
            MAP {'DE': 'Germany', 'GERMANY': 'Germany',
                 'US': 'United States', 'USA': 'United States'}
                [upper(trim(cntry, ' '))],
            cntry
        ) AS cntry
    ),
    TIMESTAMP '2026-01-01' AS dwh_create_date
FROM erp_loc_a101
