-- Each month's spend beside that of earlier months.
WITH spends AS (
    SELECT customer_id, report_period, month_start, coalesce(sum(product_price), 0) AS spent
    FROM star_orders WHERE report_period IS NOT NULL GROUP BY ALL
), looking_back AS (
    SELECT customer_id, own.report_period, past.spent, date_diff('month', past.month_start, own.month_start) AS ago
    FROM spends AS own JOIN spends AS past USING (customer_id)
)
SELECT
    customer_id, report_period,
    sum(if(ago = 0, spent, 0))::DECIMAL(25, 2) AS customer_money,
    sum(if(ago = 1, spent, 0))::DECIMAL(25, 2) AS previous_month_money,
    sum(if(ago = 12, spent, 0))::DECIMAL(25, 2) AS previous_year_money,
    sum(if(ago <= 2, spent, 0))::DECIMAL(25, 2) AS three_month_money,
    sum(spent)::DECIMAL(25, 2) AS lifetime_money
FROM looking_back
WHERE ago >= 0
GROUP BY 1, 2
