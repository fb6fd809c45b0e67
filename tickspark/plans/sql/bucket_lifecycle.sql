WITH aged AS (
    SELECT *, IF(starts_with(object_key, 'tick-data/'),
        (epoch_us(TIMESTAMPTZ '2025-01-15 18:00:00+00') - epoch_us(last_modified)) // 86400000000, 0) AS age
    FROM bucket_objects
)
SELECT CASE WHEN age < 30 THEN 'STANDARD' WHEN age < 90 THEN 'STANDARD_IA' WHEN age < 365 THEN 'GLACIER' ELSE 'EXPIRED' END AS storage_class,
    count(*) AS object_count, sum(size_bytes)::BIGINT AS total_size_bytes, min(last_modified) AS oldest, max(last_modified) AS newest
FROM aged GROUP BY ALL
