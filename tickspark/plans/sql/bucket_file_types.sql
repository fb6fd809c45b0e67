SELECT lower(string_split(object_key, '.')[-1]) AS file_type, count(*) AS object_count, sum(size_bytes)::BIGINT AS total_size_bytes
FROM bucket_objects GROUP BY ALL
