WITH lake AS (
    SELECT *, batch_timestamp AT TIME ZONE 'UTC' AS processed,
        year(processed)::INT AS year, month(processed)::INT AS month, day(processed)::INT AS day, hour(processed)::INT AS hour
    FROM price_ticks
)
SELECT year, month, day, hour,
    max(processed) < TIMESTAMP '2025-01-15 18:00:00'
        - to_days((SELECT data_retention_days FROM job_settings WHERE settings_id = 'default')) AS dropped,
    count(*) AS rows_before,
    count(*) FILTER (processed >= TIMESTAMP '2025-01-15 18:00:00'
        - to_days((SELECT data_retention_days FROM job_settings WHERE settings_id = 'default'))) AS rows_after
FROM lake GROUP BY year, month, day, hour
