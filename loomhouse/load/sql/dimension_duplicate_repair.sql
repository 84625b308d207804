-- Every fact under the smallest ids that share the natural keys of its own.
WITH sellers AS (
    SELECT own.craftsman_id, min(twin.craftsman_id) AS survivor
    FROM d_craftsman AS own JOIN d_craftsman AS twin USING (craftsman_name, craftsman_email) GROUP BY 1
), buyers AS (
    SELECT own.customer_id, min(twin.customer_id) AS survivor
    FROM d_customer AS own JOIN d_customer AS twin USING (customer_name, customer_email) GROUP BY 1
), goods AS (
    SELECT own.product_id, min(twin.product_id) AS survivor
    FROM d_product AS own JOIN d_product AS twin USING (product_name, product_description, product_price)
    GROUP BY 1
), repaired AS (
    SELECT
        order_id,
        coalesce(goods.survivor, product_id) AS good,
        coalesce(sellers.survivor, craftsman_id) AS seller,
        coalesce(buyers.survivor, customer_id) AS buyer,
        order_created_date,
        good <> product_id OR seller <> craftsman_id OR buyer <> customer_id AS repointed
    FROM f_order
    LEFT JOIN goods USING (product_id) LEFT JOIN sellers USING (craftsman_id) LEFT JOIN buyers USING (customer_id)
)
SELECT
    order_id, good AS product_id, seller AS craftsman_id, buyer AS customer_id, order_created_date, repointed,
    order_created_date IS NOT NULL
        AND order_id > min(order_id) OVER (PARTITION BY good, seller, buyer, order_created_date) AS surplus
FROM repaired
