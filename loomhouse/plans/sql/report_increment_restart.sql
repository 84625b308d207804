-- A stopped refresh shows nothing; its restart reads the same delta; the next run starts from the logged mark.
WITH first_run AS (
    SELECT
        DATE '1900-01-01' AS mark_read, count(*) AS delta_orders, count(DISTINCT customer_id) AS delta_customers,
        coalesce(max(dimension_load)::DATE, DATE '2025-01-01') AS logged,
        count(DISTINCT customer_id || ' ' || report_period) AS months
    FROM star_orders WHERE newest_load > '1900-01-01'
)
SELECT 1 AS attempt, mark_read, delta_orders, delta_customers, 0::BIGINT AS log_rows, NULL::DATE AS mark_after,
    0::BIGINT AS months_held
FROM first_run
UNION ALL SELECT 2, mark_read, delta_orders, delta_customers, 1, logged, months FROM first_run
UNION ALL
SELECT 3, logged, count(order_id), count(DISTINCT customer_id), 2,
    greatest(logged, coalesce(max(dimension_load)::DATE, DATE '2025-01-01')), months
FROM first_run LEFT JOIN star_orders ON newest_load > logged
GROUP BY logged, months
