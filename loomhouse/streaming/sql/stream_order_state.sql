-- The furthest state of each source order.
SELECT DISTINCT ON (source, order_id)
    source, order_id,
    coalesce(list_position(['created', 'in progress', 'delivery', 'done'], order_status), 0) AS stage,
    order_created_date, order_completion_date, order_status,
    count(*) OVER (PARTITION BY source, order_id) AS rows_seen
FROM (
    SELECT 's1' AS source, * FROM s1_wide
    UNION ALL BY NAME SELECT 's2' AS source, * FROM s2_orders_customers
    UNION ALL BY NAME SELECT 's3' AS source, * FROM s3_orders
    UNION ALL BY NAME SELECT 'ext' AS source, * FROM ext_products_orders
)
ORDER BY stage DESC, order_completion_date DESC NULLS LAST, order_created_date DESC NULLS LAST,
    order_status DESC NULLS LAST
