SELECT min(prd_line) AS raw_value, result AS clean_value, sum(row_count)::BIGINT AS row_count
FROM $standardize_product_line
GROUP BY upper(rtrim(prd_line, ' ')), result
