SELECT f[1] AS cid, f[2]::DATE AS bdate, f[3] AS gen
FROM $accepted_lines
WHERE table_name = 'erp_cust_az12'
