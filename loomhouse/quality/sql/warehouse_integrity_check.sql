-- Null and repeated keys, unused dimension rows and broken links.
WITH keyed AS (
    SELECT 'd_' || entity AS table_name, md5(key_name) || md5(key_detail) || key_price AS whole_key, 1 AS one
    FROM stored_entities
    UNION ALL
    SELECT 'f_order', product_id || ' ' || craftsman_id || ' ' || customer_id || ' ' || order_created_date, 1
    FROM f_order
), counts AS (
    SELECT table_name, count(one) AS total, count(whole_key) AS whole, count(DISTINCT whole_key) AS different
    FROM unnest(['d_craftsman', 'd_customer', 'd_product', 'f_order']) AS t(table_name)
    LEFT JOIN keyed USING (table_name)
    GROUP BY 1
)
SELECT table_name, 'null_key' AS check_name, total AS checked_rows, total - whole AS failed_rows FROM counts
UNION ALL SELECT table_name, 'repeated_key', total, whole - different FROM counts
UNION ALL SELECT 'd_craftsman', 'unused', count(*),
    count(*) FILTER (craftsman_id NOT IN (SELECT craftsman_id FROM f_order)) FROM d_craftsman
UNION ALL SELECT 'd_customer', 'unused', count(*),
    count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM f_order)) FROM d_customer
UNION ALL SELECT 'd_product', 'unused', count(*),
    count(*) FILTER (product_id NOT IN (SELECT product_id FROM f_order)) FROM d_product
UNION ALL SELECT 'f_order', 'missing_craftsman', count(*),
    count(*) FILTER (craftsman_id NOT IN (SELECT craftsman_id FROM d_craftsman)) FROM f_order
UNION ALL SELECT 'f_order', 'missing_customer', count(*),
    count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM d_customer)) FROM f_order
UNION ALL SELECT 'f_order', 'missing_product', count(*),
    count(*) FILTER (product_id NOT IN (SELECT product_id FROM d_product)) FROM f_order
