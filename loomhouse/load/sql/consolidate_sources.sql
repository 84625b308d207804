-- Every different wide row once.
SELECT DISTINCT * EXCLUDE (source) FROM source_rows
