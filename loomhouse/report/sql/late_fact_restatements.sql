-- Facts per month of loading and month of creation.
WITH cells AS (
    SELECT
        strftime(load_dttm, '%Y-%m') AS load_month, strftime(order_created_date, '%Y-%m') AS report_period,
        date_diff('month', order_created_date, load_dttm::DATE)::INT AS months_back,
        count(*) AS facts, count(DISTINCT customer_id) AS customers
    FROM f_order WHERE order_created_date IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, sum(facts) OVER (PARTITION BY report_period ORDER BY load_month)
    / sum(facts) OVER (PARTITION BY report_period) AS settled_share
FROM cells
