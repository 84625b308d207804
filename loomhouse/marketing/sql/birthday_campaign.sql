-- One entry per mailbox with a birthday from 15 December to 13 January.
WITH mailboxes AS (
    SELECT DISTINCT ON (email)
        lower(trim(customer_email, ' ')) AS email, customer_id, customer_name,
        make_date(if(month(customer_birthday) = 12, 2024, 2025), month(customer_birthday), day(customer_birthday))
            AS send_date
    FROM d_customer
    WHERE email <> '' AND customer_birthday <> '1900-01-01'
        AND strftime(customer_birthday, '%m-%d') NOT BETWEEN '01-14' AND '12-14'
    ORDER BY load_dttm DESC, customer_id
), tastes AS (
    SELECT customer_id, product_type, count(*) AS orders FROM star_orders GROUP BY ALL
)
SELECT
    mailboxes.*, coalesce(sum(orders), 0)::BIGINT AS count_order,
    first(product_type ORDER BY product_type IS NULL, orders DESC, product_type) AS top_product_category
FROM mailboxes LEFT JOIN tastes USING (customer_id)
GROUP BY ALL
