-- The craftsman, customer and product of each different source row in one shape. People have the price 0.
WITH numbered AS (
    SELECT DISTINCT *, to_json(struct_pack(*COLUMNS(* EXCLUDE (source))))::TEXT AS wide_row FROM source_rows
)
SELECT source, wide_row, order_created_date, 'craftsman' AS entity, craftsman_id AS source_id,
    craftsman_name AS key_name, craftsman_email AS key_detail, 0 AS key_price,
    craftsman_address AS text_value, craftsman_birthday AS date_value
FROM numbered
UNION ALL
SELECT source, wide_row, order_created_date, 'customer', customer_id,
    customer_name, customer_email, 0, customer_address, customer_birthday
FROM numbered
UNION ALL
SELECT source, wide_row, order_created_date, 'product', product_id,
    product_name, product_description, product_price, product_type, NULL
FROM numbered
