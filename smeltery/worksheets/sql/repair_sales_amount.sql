SELECT sls_sales, sls_quantity, sls_price, amount AS result, count(*) AS row_count
FROM $repaired_lines
GROUP BY ALL
