-- Natural keys that are staged with several values.
WITH conflicting AS (
    SELECT
        entity, key_name, key_detail, key_price,
        count(DISTINCT (text_value, date_value)) AS variants, count(DISTINCT wide_row) AS staged_rows
    FROM source_entities WHERE key_name || key_detail || key_price IS NOT NULL GROUP BY ALL HAVING variants > 1
)
SELECT
    entity AS dimension, key_name, key_detail, if(entity = 'product', conflicting.key_price, NULL) AS key_price,
    variants, staged_rows, count(entity_id) AS stored_rows, count(entity_id) > 0 AS aborts_merge
FROM conflicting LEFT JOIN stored_entities USING (entity, key_name, key_detail, key_price)
GROUP BY ALL
