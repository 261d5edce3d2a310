WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS orders
    FROM (
        SELECT DISTINCT upper(rtrim(sls_ord_num, ' ')) AS number,
            upper(rtrim(sls_prd_key, ' ')) AS product
        FROM crm_sales_details
    )
    WHERE number IS NOT NULL AND product IS NOT NULL
), pairs AS (
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_orders,
        a.orders AS orders_a, b.orders AS orders_b
    FROM contents AS a JOIN contents AS b USING (number)
    WHERE a.product < b.product
    GROUP BY ALL
)
SELECT *,
    pair_orders * (SELECT count(DISTINCT number) FROM contents) / (orders_a * orders_b) AS lift
FROM pairs
WHERE pair_orders >= 3
