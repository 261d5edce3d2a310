WITH nodes AS (
    SELECT (2 - grouping(category) - grouping(subcategory))::INT AS depth, category, subcategory,
        count(*) AS row_count,
        ifnull(sum(quantity), 0)::BIGINT AS total_quantity,
        ifnull(sum(sales_amount), 0)::BIGINT AS total_amount
    FROM (
        SELECT upper(rtrim(COLUMNS(['category', 'subcategory']), ' ')), quantity, sales_amount
        FROM $star_sales
    )
    GROUP BY ROLLUP (category, subcategory)
)
SELECT node.*, node.total_amount / nullif(parent.total_amount, 0) AS parent_share
FROM nodes AS node
LEFT JOIN nodes AS parent ON parent.depth = node.depth - 1
    AND (parent.depth = 0 OR parent.category IS NOT DISTINCT FROM node.category)
