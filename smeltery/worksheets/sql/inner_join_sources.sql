SELECT record.*, bdate, gen, cntry
FROM crm_cust_delta AS record
JOIN $silver_demographics AS person ON upper(rtrim(person.cid, ' ')) = upper(rtrim(cst_key, ' '))
JOIN $silver_locations AS home ON upper(rtrim(home.cid, ' ')) = upper(rtrim(cst_key, ' '))
