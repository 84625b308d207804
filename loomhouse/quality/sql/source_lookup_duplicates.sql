-- Keys that a lookup table holds more than once.
WITH held AS (
    SELECT 's2_masters_products' AS table_name, craftsman_id, product_id, NULL::BIGINT AS customer_id,
        to_json(t)::TEXT AS content
    FROM s2_masters_products AS t
    UNION ALL SELECT 's3_craftsmen', craftsman_id, NULL, NULL, to_json(t) FROM s3_craftsmen AS t
    UNION ALL SELECT 's3_customers', NULL, NULL, customer_id, to_json(t) FROM s3_customers AS t
    UNION ALL SELECT 'ext_customers', NULL, NULL, customer_id, to_json(t) FROM ext_customers AS t
), asked_for AS (
    SELECT 's2_masters_products', craftsman_id, product_id, NULL, NULL FROM s2_orders_customers
    UNION ALL SELECT 's3_craftsmen', craftsman_id, NULL, NULL, NULL FROM s3_orders
    UNION ALL SELECT 's3_customers', NULL, NULL, customer_id, NULL FROM s3_orders
    UNION ALL SELECT 'ext_customers', NULL, NULL, customer_id, NULL FROM ext_products_orders
)
SELECT
    table_name, craftsman_id, product_id, customer_id,
    count(content) AS copies, count(DISTINCT content) AS variants,
    count(*) - copies AS order_rows, order_rows * (copies - 1) AS extra_rows
FROM (FROM held UNION ALL FROM asked_for)
GROUP BY 1, 2, 3, 4
HAVING copies > 1
