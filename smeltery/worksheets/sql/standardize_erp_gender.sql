SELECT raw_gen AS gen, person.gen AS result, count(*) AS row_count
FROM $traced_demographics AS person
GROUP BY ALL
