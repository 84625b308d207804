-- Failures per source and rule.
WITH per_source AS (
    SELECT
        source, count(order_id) AS checked_rows,
        count(order_id) FILTER (coalesce(order_status, '') NOT IN ('created', 'in progress', 'delivery', 'done'))
            AS unknown_status,
        count(order_id) FILTER (order_created_date IS NULL) AS no_created_date,
        count(order_id) FILTER (order_completion_date < order_created_date) AS ends_before_start,
        count(order_id) FILTER (order_status = 'done' AND order_completion_date IS NULL) AS done_without_date,
        count(order_completion_date) FILTER (order_status IS DISTINCT FROM 'done') AS date_without_done,
        count(order_id) FILTER (coalesce(product_price, 0) <= 0) AS bad_price,
        count(order_id) FILTER (product_type IS NULL) AS no_product_type,
        count(order_id) FILTER (customer_name || customer_address || customer_birthday || customer_email IS NULL)
            AS incomplete_customer
    FROM unnest(['s1', 's2', 's3', 'ext']) AS t(source)
    LEFT JOIN (SELECT DISTINCT * FROM source_rows) USING (source)
    GROUP BY source
)
SELECT source, rule, checked_rows, failed_rows
FROM (UNPIVOT per_source ON COLUMNS(* EXCLUDE (source, checked_rows)) INTO NAME rule VALUE failed_rows)
