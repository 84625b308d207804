-- The category and craftsman that each customer ordered most often.
WITH categories AS (
    SELECT DISTINCT ON (customer_id)
        customer_id, sum(count(*)) OVER (PARTITION BY customer_id)::BIGINT AS orders,
        product_type AS top_product_category, count(*) AS category_orders,
        count(*) OVER (PARTITION BY customer_id, count(*)) > 1 AS category_tied
    FROM star_orders GROUP BY customer_id, product_type ORDER BY category_orders DESC, product_type NULLS LAST
), sellers AS (
    SELECT DISTINCT ON (customer_id)
        customer_id, craftsman_id::TEXT AS top_craftsman, count(*) AS craftsman_orders,
        count(*) OVER (PARTITION BY customer_id, count(*)) > 1 AS craftsman_tied
    FROM star_orders GROUP BY customer_id, craftsman_id ORDER BY craftsman_orders DESC, craftsman_id
)
SELECT * FROM categories JOIN sellers USING (customer_id)
