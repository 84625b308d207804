-- Orders changed since the mark.
SELECT
    order_id, customer_id, craftsman_id, product_id, product_type, product_price, order_status, report_period,
    days_taken AS diff_order_date,
    count(*) OVER (PARTITION BY customer_id, product_type) AS count_product_for_type,
    count(*) OVER (PARTITION BY customer_id, craftsman_id) AS count_product_for_craftsman
FROM star_orders
WHERE newest_load > '2024-11-01'
