-- The product dimension after a load. The values of new ids are not fixed.
WITH incoming AS (
    SELECT DISTINCT product_name, product_description, product_type, product_price
    FROM consolidate_sources
    QUALIFY product_name IS NULL OR product_description IS NULL OR product_price IS NULL
        OR 1 = row_number() OVER (
            PARTITION BY product_name, product_description, product_price
            ORDER BY order_created_date DESC NULLS LAST, product_type DESC NULLS LAST
        )
)
SELECT *, product_id AS old_id, 'kept' AS action
FROM d_product ANTI JOIN incoming USING (product_name, product_description, product_price)
UNION ALL
SELECT
    coalesce(product_id, 1e15::BIGINT + row_number() OVER (ORDER BY incoming)), incoming.*,
    TIMESTAMP '2025-01-01 02:00:00', product_id, if(product_id IS NULL, 'inserted', 'updated')
FROM incoming LEFT JOIN d_product USING (product_name, product_description, product_price)
