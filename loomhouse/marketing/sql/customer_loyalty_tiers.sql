-- Every customer's rank and tier by spend on finished orders of the last twelve months.
WITH counted AS (
    SELECT * FROM star_orders WHERE order_status = 'done' AND order_created_date BETWEEN '2023-12-01' AND '2024-11-30'
), spends AS (
    SELECT customer_id, coalesce(sum(product_price), 0)::DECIMAL(25, 2) AS spend, count(order_id) AS count_order
    FROM d_customer LEFT JOIN counted USING (customer_id) GROUP BY 1
), ranked AS (
    SELECT *, if(spend > 0, rank() OVER (ORDER BY spend DESC), NULL) AS spend_rank, count_if(spend > 0) OVER () AS n
    FROM spends
)
SELECT * EXCLUDE (n), CASE
    WHEN spend_rank IS NULL THEN 'none'
    WHEN spend_rank - 1 < n / 20 THEN 'gold'
    WHEN spend_rank - 1 < n / 4 THEN 'silver'
    ELSE 'bronze'
END AS tier
FROM ranked
