SELECT row_number() OVER (ORDER BY order_date NULLS FIRST, order_number) AS order_key, *
FROM (
    SELECT upper(rtrim(sls_ord_num, ' ')) AS order_number, min(sls_order_dt) AS order_date
    FROM $silver_sales
    WHERE sls_ord_num IS NOT NULL
    GROUP BY ALL
)
