SELECT count(*) AS total_objects, coalesce(sum(size_bytes), 0)::BIGINT AS total_size_bytes,
    printf('%.2f', total_size_bytes / 1048576)::DOUBLE AS total_size_mb,
    count(*) FILTER (starts_with(object_key, 'raw-data/')) AS raw_data_files,
    count(*) FILTER (starts_with(object_key, 'processed-data/')) AS processed_data_files,
    TIMESTAMPTZ '2025-01-15 18:00:00+00' AS last_calculated
FROM bucket_objects
