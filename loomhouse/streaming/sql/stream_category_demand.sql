-- Orders and money per type over the seven days that end on each date.
SELECT
    order_created_date + later::INT AS window_end, product_type,
    count(*) AS count_order, sum(product_price)::DECIMAL(25, 2) AS customer_money
FROM (SELECT *, unnest(range(7)) AS later FROM f_order) JOIN d_product USING (product_id)
WHERE order_created_date IS NOT NULL
GROUP BY 1, 2
