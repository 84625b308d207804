-- Favourites within each month, and whether the category differs from the customer's previous row.
WITH counted AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY customer_id, report_period, product_type) AS of_type,
        count(*) OVER (PARTITION BY customer_id, report_period, craftsman_id) AS of_seller
    FROM star_orders WHERE report_period IS NOT NULL
), months AS (
    SELECT
        customer_id, report_period,
        first(product_type ORDER BY of_type DESC, product_type NULLS LAST) AS top_product_category,
        first(craftsman_id ORDER BY of_seller DESC, craftsman_id)::TEXT AS top_craftsman
    FROM counted GROUP BY 1, 2
)
SELECT *, top_product_category IS DISTINCT FROM lag(top_product_category, 1, top_product_category)
    OVER (PARTITION BY customer_id ORDER BY report_period) AS category_changed
FROM months
