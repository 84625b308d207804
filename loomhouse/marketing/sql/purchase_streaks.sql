-- Runs of consecutive months with an order.
WITH active AS (SELECT DISTINCT customer_id, month_start FROM star_orders WHERE order_created_date <= '2024-11-30'),
starts AS (
    SELECT * FROM active
    EXCEPT SELECT customer_id, (month_start + INTERVAL 1 MONTH)::DATE FROM active
), runs AS (
    SELECT customer_id, starts.month_start AS first_month, max(active.month_start) AS last_month, count(*) AS span
    FROM active ASOF JOIN starts USING (customer_id, month_start) GROUP BY 1, 2
)
SELECT
    customer_id, sum(span)::INT AS active_months, count(*)::INT AS streaks, max(span)::INT AS longest_months,
    strftime(first(first_month ORDER BY span DESC, first_month), '%Y-%m') AS longest_start,
    max(if(last_month = '2024-11-01', span, 0))::INT AS current_months
FROM runs
GROUP BY 1
