-- The facts of a warehouse that keeps every version of each person and product. Ids are not fixed.
WITH sellers AS (SELECT DISTINCT COLUMNS('^craftsman_(name|address|birthday|email)') FROM consolidate_sources),
buyers AS (SELECT DISTINCT COLUMNS('^customer_(name|address|birthday|email)') FROM consolidate_sources),
goods AS (SELECT DISTINCT COLUMNS('^product_(name|description|type|price)') FROM consolidate_sources)
SELECT
    1e15::BIGINT + row_number() OVER () AS order_id,
    craftsman_email, sellers.craftsman_address, customer_email, buyers.customer_address,
    product_name, goods.product_type, product_price, order_created_date, order_completion_date, order_status,
    TIMESTAMP '2025-01-01 02:00:00' AS load_dttm
FROM consolidate_sources
JOIN goods USING (product_name, product_description, product_price)
JOIN sellers USING (craftsman_name, craftsman_email)
JOIN buyers USING (customer_name, customer_email)
