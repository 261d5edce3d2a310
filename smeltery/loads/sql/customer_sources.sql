-- Each customer with each combination of their ERP rows, or with nulls where there are none.
SELECT COLUMNS('^cst_'), bdate, gen, cntry
FROM (SELECT *, upper(rtrim(cst_key, ' ')) AS number FROM $silver_customers)
LEFT JOIN $silver_demographics AS person ON upper(rtrim(person.cid, ' ')) = number
LEFT JOIN $silver_locations AS home ON upper(rtrim(home.cid, ' ')) = number
