SELECT grouping(country, gender, birth_decade)::INT AS rolled_up, country, gender, birth_decade,
    count(*) AS row_count,
    count(DISTINCT customer_id) AS customer_count,
    ifnull(sum(sales_amount), 0)::BIGINT AS total_amount
FROM (
    SELECT upper(rtrim(COLUMNS(['country', 'gender']), ' ')),
        (year(birthdate) // 10 * 10)::INT AS birth_decade, customer_id, sales_amount
    FROM $star_sales
)
GROUP BY CUBE (country, gender, birth_decade)
HAVING row_count > 0
