-- Scores from 1 to 5 by the share of customers who do worse.
WITH habits AS (
    SELECT
        customer_id, (DATE '2024-12-01' - max(order_created_date))::INT AS recency_days, count(*) AS frequency,
        coalesce(sum(product_price), 0)::DECIMAL(25, 2) AS monetary
    FROM star_orders WHERE order_created_date <= '2024-12-01' GROUP BY 1
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM habits
