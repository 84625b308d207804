-- Each value that the report table would refuse.
SELECT customer_id, report_period, column_name, violation
FROM report_candidates, LATERAL (VALUES
    ('customer_name', 'null', customer_name IS NULL),
    ('customer_address', 'null', customer_address IS NULL),
    ('customer_birthday', 'null', customer_birthday IS NULL),
    ('customer_email', 'null', customer_email IS NULL),
    ('report_period', 'null', report_period IS NULL),
    ('customer_money', 'null', customer_money IS NULL),
    ('platform_money', 'null', platform_money IS NULL),
    ('avg_price_order', 'null', avg_price_order IS NULL),
    ('top_product_category', 'null', top_product_category IS NULL),
    ('customer_money', 'overflow', abs(customer_money) >= 10_000_000_000_000),
    ('avg_price_order', 'overflow', abs(avg_price_order) >= 100_000_000)
) AS rules(column_name, violation, is_broken)
WHERE is_broken
