-- The customer dimension after all orders of the first source. The values of new ids are not fixed.
WITH incoming AS (
    SELECT DISTINCT ON (customer_name, customer_email)
        customer_name, customer_address, customer_birthday, customer_email
    FROM s1_wide
    WHERE customer_name || customer_email IS NOT NULL
    ORDER BY order_created_date DESC NULLS LAST, customer_address DESC NULLS LAST, customer_birthday DESC NULLS LAST
)
SELECT * EXCLUDE (load_dttm), customer_id AS old_id, 'kept' AS action
FROM d_customer ANTI JOIN incoming USING (customer_name, customer_email)
UNION ALL
SELECT
    coalesce(customer_id, 1e15::BIGINT + row_number() OVER ()), incoming.*,
    customer_id, if(customer_id IS NULL, 'inserted', 'updated')
FROM incoming LEFT JOIN d_customer USING (customer_name, customer_email)
