SELECT country, order_year, (row_number() OVER chart)::INT AS rank_no,
    product_key, product_number, total_amount
FROM (
    SELECT upper(rtrim(country, ' ')) AS country, year(order_date)::INT AS order_year,
        product_key, product_number, ifnull(sum(sales_amount), 0)::BIGINT AS total_amount
    FROM $star_sales
    WHERE order_date IS NOT NULL AND product_key IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
WINDOW chart AS (PARTITION BY country, order_year ORDER BY total_amount DESC, product_key)
QUALIFY rank_no <= 10
