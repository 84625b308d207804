-- Orders and spend per person, over all their stored accounts.
WITH per_account AS (
    SELECT
        'dwh' AS origin, customer_id, count(*) AS orders, coalesce(sum(product_price), 0) AS spent,
        max(order_created_date) AS last_day
    FROM star_orders GROUP BY customer_id
)
SELECT
    person_id, count(*) AS buying_accounts, sum(orders)::BIGINT AS count_order,
    sum(spent)::DECIMAL(25, 2) AS customer_money, max(spent)::DECIMAL(25, 2) AS largest_account_money,
    first(customer_id ORDER BY last_day DESC NULLS LAST, customer_id DESC) AS latest_customer_id
FROM per_account JOIN customer_identity_clusters USING (origin, customer_id)
GROUP BY 1
