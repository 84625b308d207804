-- Spend and orders per customer and month once all sources are loaded.
SELECT
    buyer.old_id AS old_customer_id, buyer.customer_name, buyer.customer_email,
    strftime(order_created_date, '%Y-%m') AS report_period,
    sum(product_price)::DECIMAL(25, 2) AS customer_money,
    round(customer_money * 0.1)::BIGINT AS platform_money,
    count(*) AS count_order,
    count(*) FILTER (order_status = 'done') AS count_order_done
FROM warehouse_load
SEMI JOIN merge_product USING (product_id)
SEMI JOIN merge_craftsman USING (craftsman_id)
JOIN merge_customer AS buyer USING (customer_id)
WHERE order_created_date IS NOT NULL
GROUP BY 1, 2, 3, 4, customer_id
