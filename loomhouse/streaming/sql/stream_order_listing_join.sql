-- Each order row of the second source with each row of its listing.
SELECT
    order_id, order_created_date, order_status, customer_id, craftsman_id, product_id,
    craftsman_email, product_name, product_type, product_price
FROM s2_orders_customers NATURAL JOIN s2_masters_products
