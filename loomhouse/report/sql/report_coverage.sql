-- The facts of each month by what a full build makes of them.
WITH fates AS (
    SELECT order_id, product_price, id IS NOT NULL AS is_reported
    FROM star_orders LEFT JOIN report_first_build USING (customer_id, report_period)
)
SELECT
    strftime(order_created_date, '%Y-%m') AS report_period, count(*) AS facts,
    count(*) FILTER (is_reported) AS reported_orders,
    count(*) FILTER (NOT is_reported) AS refused_orders,
    count(*) FILTER (is_reported IS NULL) AS unlinked_orders,
    coalesce(sum(product_price) FILTER (is_reported), 0)::DECIMAL(25, 2) AS reported_money,
    coalesce(sum(product_price) FILTER (NOT is_reported), 0)::DECIMAL(25, 2) AS refused_money
FROM f_order LEFT JOIN fates USING (order_id)
GROUP BY 1
