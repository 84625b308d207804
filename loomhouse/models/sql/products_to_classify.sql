-- The rows of product_type_prediction without the prediction.
SELECT product_id, nullif(lower(trim(product_type, ' ')), '') AS known_type
FROM d_product
WHERE known_type IS NULL OR load_dttm >= '2024-07-01'
