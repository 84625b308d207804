-- The ten biggest spenders of each month and type.
SELECT
    report_period, product_type,
    row_number() OVER (PARTITION BY report_period, product_type ORDER BY sum(product_price) DESC, customer_id)::INT
        AS place,
    customer_id, customer_name, sum(product_price)::DECIMAL(25, 2) AS customer_money, count(*) AS count_order
FROM star_orders
WHERE report_period IS NOT NULL AND product_type IS NOT NULL AND product_price IS NOT NULL
GROUP BY report_period, product_type, customer_id, customer_name
QUALIFY place <= 10
