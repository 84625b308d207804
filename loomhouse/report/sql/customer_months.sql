-- The report's measures per customer and month. Undated orders form a month of null.
SELECT
    customer_id, report_period,
    sum(product_price)::DECIMAL(25, 2) AS customer_money,
    round(customer_money * 0.1)::BIGINT AS platform_money,
    count(*) AS count_order,
    -- Whole tenths of a cent keep the division exact up to the one rounding.
    round((customer_money * 1000)::HUGEINT // nullif(count(product_price), 0) * 0.001, 2)::DECIMAL(15, 2)
        AS avg_price_order,
    median(days_taken)::DECIMAL(10, 1) AS median_time_order_completed,
    count(*) FILTER (order_status = 'created') AS count_order_created,
    count(*) FILTER (order_status = 'in progress') AS count_order_in_progress,
    count(*) FILTER (order_status = 'delivery') AS count_order_delivery,
    count(*) FILTER (order_status = 'done') AS count_order_done,
    count(order_status) - count_order_done AS count_order_not_done
FROM star_orders
GROUP BY 1, 2
