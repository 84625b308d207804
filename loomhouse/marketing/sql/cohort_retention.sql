-- Customers by month of first order and months since.
WITH dated AS (
    SELECT *, min(month_start) OVER (PARTITION BY customer_id) AS first_month
    FROM star_orders WHERE month_start IS NOT NULL
), grid AS (
    SELECT
        first_month, count(DISTINCT customer_id) AS cohort_size,
        unnest(generate_series(first_month, (SELECT max(month_start) FROM dated), INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM dated GROUP BY first_month
)
SELECT
    strftime(first_month, '%Y-%m') AS cohort, date_diff('month', first_month, month_start)::INT AS months_since,
    cohort_size, count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
    coalesce(sum(product_price), 0)::DECIMAL(25, 2) AS customer_money
FROM grid LEFT JOIN dated USING (first_month, month_start)
GROUP BY 1, 2, 3
