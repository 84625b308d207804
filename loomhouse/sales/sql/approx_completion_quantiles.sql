-- Nearest-rank percentiles of the days to completion.
WITH sorted AS (
    SELECT
        strftime(order_created_date, '%Y-%m') AS report_period, product_type, count(*) AS n,
        list_sort(list((order_completion_date - order_created_date)::INT)) AS spans
    FROM f_order JOIN d_product USING (product_id)
    WHERE order_completion_date - order_created_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    report_period, product_type, n,
    spans[(50 * n + 99) // 100] AS p50_days,
    spans[(90 * n + 99) // 100] AS p90_days,
    spans[(99 * n + 99) // 100] AS p99_days
FROM sorted
