-- Shared customers, confidence and lift for each pair of categories.
WITH bought AS (
    SELECT DISTINCT customer_id, lower(trim(product_type, ' ')) AS category FROM star_orders WHERE category <> ''
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS buyers, count(DISTINCT customer_id) OVER () AS everyone
    FROM bought
)
SELECT
    a.category AS category_a, b.category AS category_b, count(*) AS customers_both,
    customers_both / max(a.buyers) AS confidence, confidence / max(b.buyers / b.everyone) AS lift
FROM sized AS a JOIN sized AS b USING (customer_id)
WHERE a.category <> b.category
GROUP BY 1, 2
