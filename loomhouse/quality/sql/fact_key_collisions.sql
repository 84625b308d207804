-- Different source rows that share an order key.
SELECT
    craftsman_name, craftsman_email, customer_name, customer_email,
    product_name, product_description, product_price, order_created_date,
    count(*) AS row_count,
    count(DISTINCT source) AS sources,
    count(DISTINCT (source, order_id)) AS source_orders,
    count(DISTINCT (order_completion_date, order_status)) AS states,
    CASE WHEN sources > 1 THEN 'cross_source' WHEN source_orders > 1 THEN 'repeat_purchase' ELSE 'versions' END
        AS kind
FROM (SELECT DISTINCT * FROM source_rows)
WHERE COLUMNS('_(name|email|description|price|created_date)$') IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
HAVING row_count > 1
