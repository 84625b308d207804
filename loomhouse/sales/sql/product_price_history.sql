-- The prices of each good in order of their first order.
SELECT
    min(product_id) AS product_id, product_name, product_price, (row_number() OVER good)::INT AS version,
    min(order_created_date) AS first_ordered, max(order_created_date) AS last_ordered, count(*) AS count_order,
    (product_price - lag(product_price) OVER good)::DECIMAL(16, 2) AS price_change
FROM f_order JOIN d_product USING (product_id)
WHERE COLUMNS('_(name|description|price|created_date)$') IS NOT NULL
GROUP BY product_name, product_description, product_price
WINDOW good AS (PARTITION BY product_name, product_description ORDER BY min(order_created_date), product_price)
