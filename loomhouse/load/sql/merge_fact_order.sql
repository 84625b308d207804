-- The fact after a merge against the stored dimensions. The values of new ids are not fixed.
WITH incoming AS (
    SELECT * FROM resolve_fact_keys
    QUALIFY order_created_date IS NULL OR 1 = row_number() OVER (
        PARTITION BY product_id, craftsman_id, customer_id, order_created_date
        ORDER BY order_completion_date DESC NULLS LAST, order_status DESC NULLS LAST
    )
)
SELECT order_id, order_id AS old_order_id, * EXCLUDE (order_id), 'kept' AS action
FROM f_order ANTI JOIN incoming USING (product_id, craftsman_id, customer_id, order_created_date)
UNION ALL
SELECT
    coalesce(order_id, 1e15::BIGINT + row_number() OVER ()), order_id, incoming.*,
    TIMESTAMP '2025-01-01 02:00:00', if(order_id IS NULL, 'inserted', 'updated')
FROM incoming LEFT JOIN f_order USING (product_id, craftsman_id, customer_id, order_created_date)
