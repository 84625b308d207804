-- The ids that hold at least a hundredth of all facts.
SELECT column_name, id, count(*) AS estimated_orders, (SELECT count(*) FROM f_order) AS total_orders
FROM (UNPIVOT f_order ON customer_id, craftsman_id, product_id INTO NAME column_name VALUE id)
GROUP BY 1, 2
HAVING count(*) * 100 >= (SELECT count(*) FROM f_order)
