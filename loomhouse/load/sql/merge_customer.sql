-- The customer dimension after a load. The values of new ids are not fixed.
WITH incoming AS (
    SELECT DISTINCT customer_name, customer_address, customer_birthday, customer_email
    FROM consolidate_sources
    QUALIFY customer_name IS NULL OR customer_email IS NULL OR 1 = row_number() OVER (
        PARTITION BY customer_name, customer_email
        ORDER BY order_created_date DESC NULLS LAST, customer_address DESC NULLS LAST,
            customer_birthday DESC NULLS LAST
    )
)
SELECT *, customer_id AS old_id, 'kept' AS action
FROM d_customer ANTI JOIN incoming USING (customer_name, customer_email)
UNION ALL
SELECT
    coalesce(customer_id, 1e15::BIGINT + row_number() OVER (ORDER BY incoming)), incoming.*,
    TIMESTAMP '2025-01-01 02:00:00', customer_id, if(customer_id IS NULL, 'inserted', 'updated')
FROM incoming LEFT JOIN d_customer USING (customer_name, customer_email)
