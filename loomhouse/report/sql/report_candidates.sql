-- The rows of a full build before the table's rules are applied.
SELECT
    customer_id, customer_name, customer_address, customer_birthday, customer_email,
    customer_money, platform_money, count_order, avg_price_order, median_time_order_completed,
    top_product_category, top_craftsman, COLUMNS('^count_order_'), report_period
FROM customer_months JOIN customer_favourites USING (customer_id) JOIN d_customer USING (customer_id)
