-- Facts from the span of the extracts that no source shows at their price.
SELECT
    held.order_id, held.customer_id, held.craftsman_id, held.product_id, order_created_date,
    held.order_status, held.product_price, count(shown.order_id) > 0 AS repriced
FROM star_orders AS held
LEFT JOIN source_rows AS shown USING (
    craftsman_name, craftsman_email, customer_name, customer_email, product_name, product_description,
    order_created_date
)
WHERE order_created_date >= '2024-07-01'
GROUP BY ALL
HAVING count(*) FILTER (shown.product_price = held.product_price) = 0
