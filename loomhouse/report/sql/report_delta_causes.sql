-- Orders per combination of tables that are newer than the mark.
SELECT
    fact_load > '2024-11-01' AS fact_newer,
    craftsman_load > '2024-11-01' AS craftsman_newer,
    customer_load > '2024-11-01' AS customer_newer,
    product_load > '2024-11-01' AS product_newer,
    count(*) AS orders,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT customer_id || ' ' || report_period) AS customer_months,
    count(*) / (SELECT count(*) FROM star_orders) AS share
FROM star_orders
GROUP BY 1, 2, 3, 4
