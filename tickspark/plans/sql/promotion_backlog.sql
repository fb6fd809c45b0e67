WITH raw AS (
    SELECT *, regexp_replace(object_key, '^raw-data/', 'processed-data/') AS processed_key
    FROM bucket_objects WHERE starts_with(object_key, 'raw-data/')
)
SELECT raw.object_key AS source_key, processed_key, IF(promoted.object_key IS NULL, 'missing', 'stale') AS reason,
    raw.size_bytes, raw.last_modified
FROM raw LEFT JOIN bucket_objects promoted ON promoted.object_key = processed_key
WHERE promoted.object_key IS NULL OR promoted.last_modified < raw.last_modified
