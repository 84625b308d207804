-- The true counts that the monthly buyer estimates approach.
WITH sold AS (
    SELECT date_trunc('month', order_created_date) AS month_start, product_type, customer_id
    FROM f_order JOIN d_product USING (product_id) WHERE order_created_date IS NOT NULL
)
SELECT
    strftime(month_start, '%Y-%m') AS report_period, product_type,
    count(*) AS count_order, count(DISTINCT customer_id) AS buyers,
    (
        SELECT count(DISTINCT customer_id) FROM sold AS past
        WHERE past.product_type IS NOT DISTINCT FROM sold.product_type
            AND date_diff('month', past.month_start, sold.month_start) BETWEEN 0 AND 11
    ) AS buyers_12m
FROM sold
GROUP BY month_start, product_type
