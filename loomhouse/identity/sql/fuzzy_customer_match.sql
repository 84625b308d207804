-- Stored customers with the birthday of an unknown account and a name at most two edits from its own.
WITH unknown AS (
    SELECT * FROM ext_customers
    WHERE customer_id NOT IN (
        SELECT customer_id FROM ext_customers SEMI JOIN d_customer USING (customer_name, customer_email)
    )
), pairs AS (
    SELECT
        unknown.customer_id AS ext_customer_id, d_customer.customer_id,
        split(nullif(lower(trim(unknown.customer_name, ' ')), ''), '') AS a,
        split(nullif(lower(trim(d_customer.customer_name, ' ')), ''), '') AS b,
        list_distinct(a || b) AS letters
    FROM unknown JOIN d_customer USING (customer_birthday)
    WHERE customer_birthday <> '1900-01-01'
), measured AS (
    -- DuckDB counts edits in bytes, so each code point of a pair is first given a byte of its own.
    SELECT *, levenshtein(
        array_to_string([chr(list_position(letters, letter)) FOR letter IN a], ''),
        array_to_string([chr(list_position(letters, letter)) FOR letter IN b], '')
    )::INT AS edits
    FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL
)
SELECT
    ext_customer_id, first(customer_id ORDER BY edits, customer_id) AS customer_id,
    min(edits) AS distance, count(DISTINCT customer_id) AS candidates
FROM measured
WHERE edits <= 2
GROUP BY 1
