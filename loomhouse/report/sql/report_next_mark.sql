-- The mark that a refresh would log from each starting mark.
WITH deltas AS (
    SELECT
        mark, count(order_id) AS delta_orders,
        coalesce(max(dimension_load)::DATE, DATE '2025-01-01') AS logged_date,
        coalesce(max(newest_load)::DATE, DATE '2025-01-01') AS logged_date_with_facts,
        greatest(mark, logged_date) AS next_mark
    FROM unnest(['1900-01-01', '2024-11-01', '2024-11-30', '2024-12-01', '2024-12-15']::DATE[]) AS t(mark)
    LEFT JOIN star_orders ON newest_load > mark
    GROUP BY mark
)
SELECT *, (SELECT count(*) FROM star_orders WHERE newest_load > next_mark) AS reread_orders FROM deltas
