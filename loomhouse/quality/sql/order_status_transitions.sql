-- Stored facts per status they have and status they would get.
WITH newest AS (
    SELECT DISTINCT ON (COLUMNS('_(name|email|description|price|created_date)$')) * FROM source_rows
    ORDER BY order_completion_date DESC NULLS LAST, order_status DESC NULLS LAST
)
SELECT
    held.order_status AS old_status, newest.order_status AS new_status, count(*) AS facts,
    count(*) FILTER (held.order_completion_date IS DISTINCT FROM newest.order_completion_date)
        AS completion_changed,
    coalesce(
        list_position(['created', 'in progress', 'delivery', 'done'], new_status)
            < list_position(['created', 'in progress', 'delivery', 'done'], old_status),
        false
    ) AS backwards
FROM star_orders AS held
JOIN newest USING (
    craftsman_name, craftsman_email, customer_name, customer_email, product_name, product_description,
    product_price, order_created_date
)
GROUP BY 1, 2
