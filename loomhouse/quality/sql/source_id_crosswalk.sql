-- Source ids with the warehouse ids they lead to.
WITH links AS (
    SELECT DISTINCT entity, source, source_id, entity_id AS warehouse_id
    FROM source_entities LEFT JOIN stored_entities USING (entity, key_name, key_detail, key_price)
    WHERE source_id IS NOT NULL
)
SELECT *, count(warehouse_id) OVER (PARTITION BY entity, source, source_id) AS targets
FROM links
QUALIFY warehouse_id IS NOT NULL OR targets = 0
