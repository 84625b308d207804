-- The rows of completion_days_forecast without the prediction.
SELECT order_id, CASE
    WHEN order_status = 'done' AND order_completion_date >= order_created_date
    THEN (order_completion_date - order_created_date)::INT
END AS actual_days
FROM f_order JOIN d_product USING (product_id)
WHERE order_created_date >= '2024-07-01'
