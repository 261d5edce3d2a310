SELECT gender, product_line, ifnull(sum(sales_amount), 0)::BIGINT AS total_amount
FROM $star_sales
GROUP BY ALL
