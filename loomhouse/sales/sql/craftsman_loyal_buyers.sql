-- Buyers, repeat buyers and fans per craftsman.
WITH pairs AS (
    SELECT
        craftsman_id, list(DISTINCT order_created_date ORDER BY order_created_date) AS visits,
        row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, craftsman_id) AS liking
    FROM star_orders WHERE order_created_date IS NOT NULL GROUP BY craftsman_id, customer_id
)
SELECT
    craftsman_id, count(*) AS buyers, count(visits[2]) AS repeat_buyers,
    median(visits[2] - visits[1])::DECIMAL(10, 1) AS median_days_to_return, count(*) FILTER (liking = 1) AS fans
FROM pairs
GROUP BY 1
