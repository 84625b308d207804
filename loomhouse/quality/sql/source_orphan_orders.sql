-- Order rows that refer to a lookup row that is not there.
WITH third AS (
    SELECT
        *,
        NOT EXISTS (FROM s3_craftsmen AS held WHERE held.craftsman_id = s3_orders.craftsman_id) AS no_seller,
        NOT EXISTS (FROM s3_customers AS held WHERE held.customer_id = s3_orders.customer_id) AS no_buyer
    FROM s3_orders
)
SELECT 's2' AS source, order_id, order_created_date, 'listing' AS missing,
    product_id IS NULL OR craftsman_id IS NULL AS null_reference
FROM s2_orders_customers ANTI JOIN s2_masters_products USING (product_id, craftsman_id)
UNION ALL
SELECT 's3', order_id, order_created_date,
    CASE WHEN no_seller AND no_buyer THEN 'both' WHEN no_seller THEN 'craftsman' ELSE 'customer' END,
    craftsman_id IS NULL OR customer_id IS NULL
FROM third WHERE no_seller OR no_buyer
UNION ALL
SELECT 'ext', order_id, order_created_date, 'customer', customer_id IS NULL
FROM ext_products_orders ANTI JOIN ext_customers USING (customer_id)
