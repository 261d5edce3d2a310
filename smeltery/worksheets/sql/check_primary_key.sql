SELECT min(person.cid) AS cid, count(*) AS row_count
FROM $silver_demographics AS person
GROUP BY upper(rtrim(person.cid, ' '))
HAVING count(person.cid) <> 1
