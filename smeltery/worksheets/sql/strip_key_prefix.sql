SELECT raw_cid AS cid, person.cid AS result, count(*) AS row_count
FROM $traced_demographics AS person
GROUP BY ALL
