-- Facts per hour of loading.
SELECT
    date_trunc('hour', load_dttm) AS window_start, count(*) AS facts,
    count(*) FILTER (order_status = 'done') AS done_facts,
    count(*) - count(order_created_date) AS undated_facts,
    count(*) FILTER (load_dttm::DATE - order_created_date > 30) AS old_facts,
    min(order_created_date) AS oldest_created
FROM f_order
GROUP BY 1
