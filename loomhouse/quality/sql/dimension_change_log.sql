-- Stored attributes that differ from those of the newest order with the same natural key.
WITH newest AS (
    SELECT DISTINCT ON (entity, key_name, key_detail, key_price) * FROM source_entities
    ORDER BY order_created_date DESC NULLS LAST, text_value DESC NULLS LAST, date_value DESC NULLS LAST
)
SELECT entity AS dimension, entity_id AS row_id, attribute, old_value, new_value
FROM stored_entities AS held JOIN newest USING (entity, key_name, key_detail, key_price), LATERAL (VALUES
    (if(entity = 'product', 'type', 'address'), held.text_value, newest.text_value),
    ('birthday', held.date_value::TEXT, newest.date_value::TEXT)
) AS attributes(attribute, old_value, new_value)
WHERE old_value IS DISTINCT FROM new_value
