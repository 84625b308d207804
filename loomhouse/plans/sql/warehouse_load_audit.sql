-- What a load that stamps only real changes logs for each table.
WITH loaded AS (
    SELECT 'd_craftsman' AS table_name, old_id FROM merge_craftsman
    UNION ALL SELECT 'd_customer', old_id FROM merge_customer
    UNION ALL SELECT 'd_product', old_id FROM merge_product
    UNION ALL SELECT 'f_order', old_order_id FROM warehouse_load
), changed AS (
    SELECT 'd_' || dimension AS table_name, row_id FROM dimension_change_log
    UNION
    SELECT 'f_order', order_id FROM warehouse_load AS later JOIN f_order AS earlier USING (order_id)
    WHERE later.order_status IS DISTINCT FROM earlier.order_status
        OR later.order_completion_date IS DISTINCT FROM earlier.order_completion_date
), conflicting AS (
    SELECT 'd_' || dimension AS table_name FROM merge_conflicts
    UNION ALL
    SELECT 'f_order'
    FROM consolidate_sources
    JOIN merge_product AS good USING (product_name, product_description, product_price)
    JOIN merge_craftsman AS seller USING (craftsman_name, craftsman_email)
    JOIN merge_customer AS buyer USING (customer_name, customer_email)
    WHERE order_created_date IS NOT NULL
    GROUP BY good.product_id, seller.craftsman_id, buyer.customer_id, order_created_date
    HAVING count(DISTINCT (order_completion_date, order_status)) > 1
)
SELECT
    table_name,
    (SELECT count(*) FROM changed WHERE table_name = t.table_name) AS updated_rows,
    (SELECT count(*) FROM loaded WHERE table_name = t.table_name AND old_id IS NULL) AS inserted_rows,
    (SELECT count(*) FROM loaded WHERE table_name = t.table_name) AS rows_after,
    (SELECT count(*) FROM conflicting WHERE table_name = t.table_name) AS conflicting_keys,
    (SELECT count(*) FROM null_key_quarantine WHERE effect = 'lost' AND t.table_name = 'f_order') AS lost_rows
FROM unnest(['d_craftsman', 'd_customer', 'd_product', 'f_order']) AS t(table_name)
