-- Sales by month and type, with all subtotals.
SELECT
    ['month_type', 'month', 'type', 'total'][grouping(report_period, product_type) + 1] AS level,
    report_period, product_type, count(*) AS count_order,
    count(DISTINCT customer_id) AS customers, count(DISTINCT craftsman_id) AS craftsmen,
    sum(product_price)::DECIMAL(25, 2) AS customer_money, round(customer_money * 0.1)::BIGINT AS platform_money
FROM star_orders
WHERE order_created_date IS NOT NULL
GROUP BY CUBE (report_period, product_type)
HAVING count_order > 0
