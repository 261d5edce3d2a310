SELECT * REPLACE (
        if(upper(cid[:3]) = 'NAS', cid[4:], cid) AS cid,
        if(bdate <= DATE '2026-01-01', bdate, NULL) AS bdate,
        ifnull(MAP {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'}
            [upper(trim(gen, ' '))], 'N/A') AS gen
    ),
    TIMESTAMP '2026-01-01' AS dwh_create_date
FROM erp_cust_az12
