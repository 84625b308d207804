-- The first day on which each customer's spend reached each milestone.
WITH totals AS (
    SELECT
        customer_id, unnest([500, 2000, 10000]) AS milestone, order_created_date AS reached_on,
        (sum(product_price) OVER so_far)::DECIMAL(25, 2) AS total_money, count(*) OVER so_far AS count_order
    FROM f_order JOIN d_product USING (product_id)
    WHERE order_status = 'done' AND order_created_date IS NOT NULL AND product_price > 0
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY order_created_date)
)
SELECT DISTINCT ON (customer_id, milestone) * FROM totals WHERE total_money >= milestone ORDER BY reached_on
