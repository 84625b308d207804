-- The rows of customer_churn_scores without the learned probability.
SELECT
    customer_id,
    count(*) FILTER (order_created_date < '2024-06-01') AS past_orders,
    count(*) FILTER (order_created_date - DATE '2024-06-01' BETWEEN 0 AND 179) = 0 AS churned
FROM f_order
GROUP BY 1
HAVING past_orders > 0
