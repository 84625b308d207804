-- The rows of customer_segments without the learned segment.
SELECT customer_id, frequency AS count_order, greatest(monetary, 0) AS customer_money, recency_days
FROM customer_rfm_scores
