SELECT COLUMNS('^cst_'), bdate, gen, cntry
FROM (SELECT *, upper(rtrim(cst_key, ' ')) AS number FROM $silver_customers)
JOIN (SELECT bdate, gen, upper(rtrim(cid, ' ')) AS number FROM $silver_demographics) USING (number)
JOIN (SELECT cntry, upper(rtrim(cid, ' ')) AS number FROM $silver_locations) USING (number)
