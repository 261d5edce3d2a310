SELECT min(v.cat_id) AS cat_id, prd_line
FROM $silver_products AS v
GROUP BY upper(rtrim(v.cat_id, ' ')), prd_line
