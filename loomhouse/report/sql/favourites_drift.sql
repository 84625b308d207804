-- Customers whose favourites in the delta are not those of their whole history.
WITH recent AS (
    SELECT
        customer_id, count(*) AS delta_orders,
        first(product_type ORDER BY count_product_for_type DESC, product_type NULLS LAST) AS delta_category,
        first(craftsman_id ORDER BY count_product_for_craftsman DESC, craftsman_id) AS delta_craftsman
    FROM report_delta GROUP BY 1
)
SELECT
    customer_id, delta_orders, orders AS history_orders, delta_category, top_product_category AS history_category,
    delta_craftsman, top_craftsman::BIGINT AS history_craftsman
FROM recent JOIN customer_favourites USING (customer_id)
WHERE delta_category IS DISTINCT FROM history_category OR delta_craftsman <> history_craftsman
