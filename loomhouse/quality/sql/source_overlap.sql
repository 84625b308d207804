-- Natural keys per set of sources that show them.
WITH shown AS (
    SELECT
        entity, count(entity_id) > 0 AS is_known,
        concat_ws(
            '+', max(source) FILTER (source = 's1'), max(source) FILTER (source = 's2'),
            max(source) FILTER (source = 's3'), max(source) FILTER (source = 'ext')
        ) AS sources
    FROM source_entities LEFT JOIN stored_entities USING (entity, key_name, key_detail, key_price)
    WHERE key_name || key_detail || key_price IS NOT NULL
    GROUP BY entity, key_name, key_detail, key_price
)
SELECT entity, sources, count(*) AS key_count, count(*) FILTER (is_known) AS known_count FROM shown GROUP BY ALL
