-- Former regulars with their most used craftsman among those still selling.
WITH dated AS (
    SELECT
        *,
        DATE '2024-12-01' - max(order_created_date) OVER (PARTITION BY craftsman_id) <= 90 AS is_selling,
        count(*) OVER (PARTITION BY customer_id, craftsman_id) AS of_seller
    FROM star_orders WHERE order_created_date IS NOT NULL
)
SELECT
    customer_id, customer_email, max(order_created_date) AS last_order_date, count(*) AS count_order,
    coalesce(sum(product_price), 0)::DECIMAL(25, 2) AS customer_money,
    first(craftsman_id ORDER BY of_seller DESC, craftsman_id) FILTER (is_selling) AS suggested_craftsman_id
FROM dated
GROUP BY 1, 2
HAVING count_order >= 3 AND DATE '2024-12-01' - last_order_date > 180
