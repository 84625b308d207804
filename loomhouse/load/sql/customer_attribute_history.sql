-- The addresses and birthdays that each customer's orders showed, in order of time.
WITH daily AS (
    SELECT DISTINCT ON (customer_name, customer_email, order_created_date) *
    FROM source_rows
    WHERE customer_name || customer_email || order_created_date IS NOT NULL
    ORDER BY customer_address DESC NULLS LAST, customer_birthday DESC NULLS LAST
), changes AS (
    SELECT own.*
    FROM daily AS own
    ASOF LEFT JOIN daily AS past
        ON own.customer_name = past.customer_name AND own.customer_email = past.customer_email
        AND own.order_created_date > past.order_created_date
    WHERE past.order_id IS NULL
        OR own.customer_address IS DISTINCT FROM past.customer_address
        OR own.customer_birthday IS DISTINCT FROM past.customer_birthday
)
SELECT
    customer_name, customer_email, (row_number() OVER timeline)::INT AS version, customer_address, customer_birthday,
    order_created_date AS valid_from, lead(order_created_date) OVER timeline AS valid_until
FROM changes
WINDOW timeline AS (PARTITION BY customer_name, customer_email ORDER BY order_created_date)
