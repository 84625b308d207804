-- Order keys per month, by the sides that hold them.
WITH sides AS (
    SELECT COLUMNS('_(name|email|description|price|created_date)$'), bit_or(side) AS held_by
    FROM (SELECT 1 AS side, * FROM source_rows UNION ALL BY NAME SELECT 2 AS side, * FROM star_orders)
    GROUP BY ALL
)
SELECT
    strftime(order_created_date, '%Y-%m') AS report_period,
    count(*) FILTER (held_by = 3) AS both_orders,
    count(*) FILTER (held_by = 1) AS source_only_orders,
    count(*) FILTER (held_by = 2) AS warehouse_only_orders,
    sum(if(held_by = 3, product_price, 0))::DECIMAL(25, 2) AS both_money,
    sum(if(held_by = 1, product_price, 0))::DECIMAL(25, 2) AS source_only_money,
    sum(if(held_by = 2, product_price, 0))::DECIMAL(25, 2) AS warehouse_only_money
FROM sides
WHERE COLUMNS(*) IS NOT NULL
GROUP BY 1
