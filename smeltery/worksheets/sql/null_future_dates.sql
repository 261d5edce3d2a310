SELECT raw_bdate AS bdate, person.bdate AS result, count(*) AS row_count
FROM $traced_demographics AS person
GROUP BY ALL
