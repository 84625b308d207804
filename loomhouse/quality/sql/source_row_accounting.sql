-- Each source's rows at each step on the way into staging.
WITH delivered AS (
    SELECT 's1' AS source, count(*) AS order_rows FROM s1_wide
    UNION ALL SELECT 's2', count(*) FROM s2_orders_customers
    UNION ALL SELECT 's3', count(*) FROM s3_orders
    UNION ALL SELECT 'ext', count(*) FROM ext_products_orders
), different AS (
    SELECT source, count(*) OVER (PARTITION BY wide_row) AS holders FROM source_entities WHERE entity = 'product'
)
SELECT
    *,
    (SELECT count(*) FROM source_orphan_orders WHERE source = delivered.source) AS orphan_rows,
    (SELECT count(*) FROM source_rows WHERE source = delivered.source) AS joined_rows,
    (SELECT count(*) FROM different WHERE source = delivered.source) AS distinct_rows,
    (SELECT count(*) FROM different WHERE source = delivered.source AND holders > 1) AS shared_rows
FROM delivered
