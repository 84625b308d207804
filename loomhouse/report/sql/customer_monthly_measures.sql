-- The measures of every month in which a customer ordered.
SELECT * FROM customer_months WHERE report_period IS NOT NULL
