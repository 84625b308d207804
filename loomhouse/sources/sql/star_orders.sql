-- The facts that have all three dimension rows.
SELECT
    f.* EXCLUDE (load_dttm),
    seller.* EXCLUDE (craftsman_id, load_dttm),
    buyer.* EXCLUDE (customer_id, load_dttm),
    good.* EXCLUDE (product_id, load_dttm),
    f.load_dttm AS fact_load,
    seller.load_dttm AS craftsman_load,
    buyer.load_dttm AS customer_load,
    good.load_dttm AS product_load,
    greatest(craftsman_load, customer_load, product_load) AS dimension_load,
    greatest(fact_load, dimension_load) AS newest_load,
    strftime(order_created_date, '%Y-%m') AS report_period,
    date_trunc('month', order_created_date)::DATE AS month_start,
    date_diff('day', order_created_date, order_completion_date)::INT AS days_taken
FROM f_order AS f
JOIN d_craftsman AS seller USING (craftsman_id)
JOIN d_customer AS buyer USING (customer_id)
JOIN d_product AS good USING (product_id)
