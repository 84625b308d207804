-- The wide rows of every order system, repeats included.
SELECT 's1' AS source, * FROM s1_wide
UNION ALL BY NAME
SELECT 's2' AS source, * FROM s2_orders_customers NATURAL JOIN s2_masters_products
UNION ALL BY NAME
SELECT 's3' AS source, * FROM s3_orders NATURAL JOIN s3_craftsmen NATURAL JOIN s3_customers
UNION ALL BY NAME
SELECT 'ext' AS source, * FROM ext_products_orders NATURAL JOIN ext_customers
