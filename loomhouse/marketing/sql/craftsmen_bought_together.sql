-- The five craftsmen who share the most buyers with each craftsman.
WITH links AS (SELECT DISTINCT customer_id, craftsman_id FROM f_order)
SELECT
    a.craftsman_id,
    row_number() OVER (PARTITION BY a.craftsman_id ORDER BY count(*) DESC, b.craftsman_id)::INT AS place,
    b.craftsman_id AS other_craftsman_id, count(*) AS shared_buyers
FROM links AS a JOIN links AS b USING (customer_id)
WHERE a.craftsman_id <> b.craftsman_id
GROUP BY a.craftsman_id, b.craftsman_id
HAVING shared_buyers >= 3
QUALIFY place <= 5
