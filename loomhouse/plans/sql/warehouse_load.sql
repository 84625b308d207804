-- All facts after the regular load. The values of new ids are not fixed.
WITH incoming AS (
    SELECT
        good.product_id, seller.craftsman_id, buyer.customer_id,
        order_created_date, order_completion_date, order_status
    FROM consolidate_sources
    JOIN merge_product AS good USING (product_name, product_description, product_price)
    JOIN merge_craftsman AS seller USING (craftsman_name, craftsman_email)
    JOIN merge_customer AS buyer USING (customer_name, customer_email)
    QUALIFY order_created_date IS NULL OR 1 = row_number() OVER (
        PARTITION BY good.product_id, seller.craftsman_id, buyer.customer_id, order_created_date
        ORDER BY order_completion_date DESC NULLS LAST, order_status DESC NULLS LAST
    )
), facts AS (
    SELECT * FROM f_order ANTI JOIN incoming USING (product_id, craftsman_id, customer_id, order_created_date)
    UNION ALL
    SELECT order_id, incoming.*, TIMESTAMP '2025-01-01 02:00:00'
    FROM incoming LEFT JOIN f_order USING (product_id, craftsman_id, customer_id, order_created_date)
)
SELECT
    coalesce(facts.order_id, 1e15::BIGINT + row_number() OVER ()) AS order_id, facts.order_id AS old_order_id,
    product_id, craftsman_id, customer_id, craftsman_email, customer_email, product_name, product_price,
    order_created_date, order_completion_date, order_status, facts.load_dttm
FROM facts
LEFT JOIN merge_product USING (product_id)
LEFT JOIN merge_craftsman USING (craftsman_id)
LEFT JOIN merge_customer USING (customer_id)
