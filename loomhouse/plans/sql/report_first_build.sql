-- The candidate rows that break no rule. Ids are not fixed.
SELECT 1e15::BIGINT + row_number() OVER () AS id, * REPLACE (
    customer_money::DECIMAL(15, 2) AS customer_money, avg_price_order::DECIMAL(10, 2) AS avg_price_order
)
FROM report_candidates ANTI JOIN report_constraint_check USING (customer_id, report_period)
WHERE report_period IS NOT NULL
