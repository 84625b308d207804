-- Unfinished orders per craftsman and status.
SELECT
    craftsman_id, order_status, count(*) AS open_orders,
    count(*) FILTER (waited <= 7) AS age_0_7,
    count(*) FILTER (waited BETWEEN 8 AND 30) AS age_8_30,
    count(*) FILTER (waited BETWEEN 31 AND 90) AS age_31_90,
    count(*) FILTER (waited > 90) AS age_over_90,
    sum(product_price)::DECIMAL(25, 2) AS open_money,
    first(order_id ORDER BY waited DESC, order_id) AS oldest_order_id,
    max(waited)::INT AS oldest_days
FROM (SELECT *, DATE '2024-12-01' - order_created_date AS waited FROM star_orders)
WHERE order_status IN ('created', 'in progress', 'delivery') AND waited >= 0
GROUP BY 1, 2
