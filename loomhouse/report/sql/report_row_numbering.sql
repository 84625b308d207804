-- Report rows numbered by period, then customer.
SELECT
    row_number() OVER (ORDER BY report_period, customer_id) AS id,
    customer_id, report_period, count(*) AS count_order
FROM star_orders
WHERE report_period IS NOT NULL
GROUP BY customer_id, report_period
