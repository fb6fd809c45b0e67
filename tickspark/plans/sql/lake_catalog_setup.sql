WITH lake AS (
    SELECT *, batch_timestamp AT TIME ZONE 'UTC' AS processed,
        year(processed)::INT AS year, month(processed)::INT AS month, day(processed)::INT AS day, hour(processed)::INT AS hour
    FROM price_ticks
)
SELECT year, month, day, hour, printf('year=%d/month=%d/day=%d/hour=%d', year, month, day, hour) AS partition_path,
    count(*) AS row_count, count(DISTINCT symbol) AS symbol_count,
    min(fetch_timestamp) AS first_fetch, max(fetch_timestamp) AS last_fetch
FROM lake GROUP BY year, month, day, hour
