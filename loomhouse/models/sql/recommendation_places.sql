-- The places that craftsman_recommendations fills for each customer.
WITH known AS (SELECT * FROM f_order WHERE order_created_date < '2024-09-01')
SELECT DISTINCT
    customer_id,
    unnest(generate_series(1, (SELECT least(count(DISTINCT craftsman_id), 10) FROM known)))::INT AS place
FROM known
