SELECT cid, bdate, if(bdate < DATE '1991-01-01', 'too_early', 'future') AS problem
FROM erp_cust_az12
WHERE bdate NOT BETWEEN DATE '1991-01-01' AND DATE '2026-01-01'
