-- The stream ends with the measures of the batch job.
SELECT * FROM customer_monthly_measures
