-- A stopped load shows nothing; a repeated one adds only the rows whose key holds a null.
WITH loaded AS (
    SELECT 'd_craftsman' AS table_name, old_id, load_dttm, craftsman_name || craftsman_email AS whole_key
    FROM merge_craftsman
    UNION ALL SELECT 'd_customer', old_id, load_dttm, customer_name || customer_email FROM merge_customer
    UNION ALL
    SELECT 'd_product', old_id, load_dttm, product_name || product_description || product_price FROM merge_product
    UNION ALL SELECT 'f_order', old_order_id, load_dttm, order_created_date::TEXT FROM warehouse_load
), counts AS (
    SELECT
        table_name, count(old_id) AS earlier, count(load_dttm) AS later,
        count(*) FILTER (load_dttm = '2025-01-01 02:00:00') AS stamped,
        count(load_dttm) FILTER (old_id IS NULL AND whole_key IS NULL) AS keyless
    FROM unnest(['d_craftsman', 'd_customer', 'd_product', 'f_order']) AS t(table_name)
    LEFT JOIN loaded USING (table_name)
    GROUP BY 1
)
SELECT 1 AS attempt, table_name, earlier AS row_count, 0::BIGINT AS stamped_rows FROM counts
UNION ALL SELECT 2, table_name, later, stamped FROM counts
UNION ALL SELECT 3, table_name, later + keyless, stamped FROM counts
