SELECT *, violations = 0 AS passed
FROM (VALUES
    ('check_primary_keys', (SELECT count(*) FROM $check_primary_keys)),
    ('check_whitespace', (SELECT count(*) FROM $check_whitespace)),
    ('check_category_whitespace', (SELECT count(*) FROM $check_category_whitespace)),
    ('check_missing_cost', (SELECT count(*) FROM $check_missing_cost)),
    ('check_birthdate_range', (SELECT count(*) FROM $check_birthdate_range)),
    ('check_customer_fanout', (SELECT count(*) FROM $check_customer_fanout)),
    ('check_product_fanout', (SELECT count(*) FROM $check_product_fanout)),
    ('check_foreign_keys', (SELECT count(*) FROM $check_foreign_keys)),
    ('check_date_order', (SELECT count(*) FROM $check_date_order)),
    ('check_measure_consistency', (SELECT count(*) FROM $check_measure_consistency))
) AS results (check_name, violations)
