-- The rows of the three dimensions in one shape. People have the price 0.
SELECT 'craftsman' AS entity, craftsman_id AS entity_id, craftsman_name AS key_name, craftsman_email AS key_detail,
    0 AS key_price, craftsman_address AS text_value, craftsman_birthday AS date_value
FROM d_craftsman
UNION ALL
SELECT 'customer', customer_id, customer_name, customer_email, 0, customer_address, customer_birthday FROM d_customer
UNION ALL
SELECT 'product', product_id, product_name, product_description, product_price, product_type, NULL FROM d_product
