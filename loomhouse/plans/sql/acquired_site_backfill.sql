-- What each year of the acquired site's history does to each table.
WITH staged AS (
    SELECT DISTINCT *, coalesce(year(order_created_date), 0)::INT AS batch_year
    FROM ext_products_orders NATURAL JOIN ext_customers
), variants AS (
    SELECT DISTINCT batch_year, 'craftsman' AS entity, craftsman_name AS key_name, craftsman_email AS key_detail,
        0 AS key_price, craftsman_address AS text_value, craftsman_birthday AS date_value
    FROM staged
    UNION SELECT batch_year, 'customer', customer_name, customer_email, 0, customer_address, customer_birthday
    FROM staged
    UNION SELECT batch_year, 'product', product_name, product_description, product_price, product_type, NULL
    FROM staged
), keyed AS (
    SELECT
        batch_year, entity, count(DISTINCT entity_id) AS copies,
        batch_year > min(batch_year) OVER (PARTITION BY entity, key_name, key_detail, key_price) AS came_before
    FROM variants LEFT JOIN stored_entities USING (entity, key_name, key_detail, key_price)
    WHERE key_name || key_detail || key_price IS NOT NULL
    GROUP BY batch_year, entity, key_name, key_detail, key_price
), incoming AS (
    SELECT batch_year, good.product_id, seller.craftsman_id, buyer.customer_id, order_created_date
    FROM staged
    LEFT JOIN d_product AS good USING (product_name, product_description, product_price)
    LEFT JOIN d_craftsman AS seller USING (craftsman_name, craftsman_email)
    LEFT JOIN d_customer AS buyer USING (customer_name, customer_email)
    WHERE craftsman_name || craftsman_email || customer_name || customer_email
        || product_name || product_description || product_price IS NOT NULL
    QUALIFY order_created_date IS NULL OR 1 = row_number() OVER (
        PARTITION BY good.product_id, seller.craftsman_id, buyer.customer_id, order_created_date, craftsman_name,
            craftsman_email, customer_name, customer_email, product_name, product_description, product_price
    )
), effects AS (
    SELECT batch_year, 'd_' || entity AS table_name, greatest(copies, came_before::INT) AS updated,
        (copies = 0 AND NOT came_before)::INT AS inserted
    FROM keyed
    UNION ALL SELECT batch_year, 'd_' || entity, 0, 1 FROM variants WHERE key_name || key_detail || key_price IS NULL
    UNION ALL
    SELECT batch_year, 'f_order', (order_id IS NOT NULL)::INT, (order_id IS NULL)::INT
    FROM incoming LEFT JOIN f_order USING (product_id, craftsman_id, customer_id, order_created_date)
    UNION ALL SELECT batch_year, 'f_order', 0, 0 FROM staged
), sizes AS (
    SELECT 'd_craftsman' AS table_name, count(*) AS rows_before FROM d_craftsman
    UNION ALL SELECT 'd_customer', count(*) FROM d_customer
    UNION ALL SELECT 'd_product', count(*) FROM d_product
    UNION ALL SELECT 'f_order', count(*) FROM f_order
)
SELECT
    batch_year, table_name, sum(updated)::BIGINT AS updated_rows, sum(inserted)::BIGINT AS inserted_rows,
    (rows_before + sum(sum(inserted)) OVER (PARTITION BY table_name ORDER BY batch_year))::BIGINT AS rows_after
FROM effects JOIN sizes USING (table_name)
GROUP BY batch_year, table_name, rows_before
