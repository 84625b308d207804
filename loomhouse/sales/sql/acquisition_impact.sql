-- The acquired site's orders per month, by whether the warehouse knows their people.
WITH placed AS (
    SELECT DISTINCT COLUMNS('_(name|email|description|price|created_date)$')
    FROM ext_products_orders NATURAL JOIN ext_customers
), flagged AS (
    SELECT
        *,
        EXISTS (FROM d_customer WHERE customer_name = placed.customer_name AND customer_email = placed.customer_email)
            AS known_customer,
        EXISTS (
            FROM d_craftsman WHERE craftsman_name = placed.craftsman_name AND craftsman_email = placed.craftsman_email
        ) AS known_craftsman
    FROM placed WHERE COLUMNS(*) IS NOT NULL
)
SELECT
    strftime(order_created_date, '%Y-%m') AS report_period, known_customer, known_craftsman,
    count(*) AS count_order, count(DISTINCT (customer_name, customer_email)) AS customers,
    sum(product_price)::DECIMAL(25, 2) AS customer_money, round(customer_money * 0.1)::BIGINT AS platform_money
FROM flagged
GROUP BY 1, 2, 3
