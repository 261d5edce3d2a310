SELECT product_number, total_amount, rank_no, reached / revenue AS cumulative_share,
    CASE WHEN (reached - total_amount) * 100 < revenue * 80 THEN 'A'
         WHEN (reached - total_amount) * 100 < revenue * 95 THEN 'B'
         ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER best AS rank_no, sum(total_amount) OVER best AS reached,
        sum(total_amount) OVER () AS revenue
    FROM (
        SELECT upper(rtrim(sls_prd_key, ' ')) AS product_number,
            sum(sls_sales)::BIGINT AS total_amount
        FROM $silver_sales
        GROUP BY ALL
    )
    WHERE product_number IS NOT NULL AND total_amount > 0
    WINDOW best AS (ORDER BY total_amount DESC, product_number)
)
