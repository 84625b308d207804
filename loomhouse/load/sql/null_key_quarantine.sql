-- Staged rows with a null in a natural key or in the created date.
SELECT
    order_id, order_created_date, product_price,
    concat_ws(
        ',',
        if(craftsman_name IS NULL, 'craftsman_name', NULL),
        if(craftsman_email IS NULL, 'craftsman_email', NULL),
        if(customer_name IS NULL, 'customer_name', NULL),
        if(customer_email IS NULL, 'customer_email', NULL),
        if(product_name IS NULL, 'product_name', NULL),
        if(product_description IS NULL, 'product_description', NULL),
        if(product_price IS NULL, 'product_price', NULL),
        if(order_created_date IS NULL, 'order_created_date', NULL)
    ) AS null_columns,
    if(null_columns = 'order_created_date', 'reinserted', 'lost') AS effect
FROM consolidate_sources
WHERE null_columns <> ''
