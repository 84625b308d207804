-- Sales per craftsman and month.
SELECT
    craftsman_id, report_period,
    sum(product_price)::DECIMAL(25, 2) AS sales_money,
    round(sales_money * 0.1)::BIGINT AS platform_money,
    count(*) AS count_order,
    count(DISTINCT customer_id) AS customers,
    median(days_taken)::DECIMAL(10, 1) AS median_time_order_completed,
    count(*) FILTER (order_status = 'done') AS count_order_done,
    count(order_status) - count_order_done AS count_order_not_done,
    first(product_type ORDER BY of_type DESC, product_type NULLS LAST) AS top_product_category
FROM (SELECT *, count(*) OVER (PARTITION BY craftsman_id, report_period, product_type) AS of_type FROM star_orders)
WHERE report_period IS NOT NULL
GROUP BY 1, 2
