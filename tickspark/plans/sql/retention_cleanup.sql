WITH rules (table_name, cutoff) AS (
    VALUES ('price_ticks', TIMESTAMPTZ '2024-12-16 18:00:00+00'), ('market_overviews', TIMESTAMPTZ '2024-12-16 18:00:00+00'),
        ('run_metrics', TIMESTAMPTZ '2024-10-17 18:00:00+00'), ('bucket_objects', TIMESTAMPTZ '2024-12-16 18:00:00+00')
), times (origin, moment) AS (
    SELECT 'price_ticks', fetch_timestamp FROM price_ticks
    UNION ALL SELECT 'market_overviews', fetch_timestamp FROM market_overviews
    UNION ALL SELECT 'run_metrics', run_timestamp FROM run_metrics
    UNION ALL SELECT 'bucket_objects', last_modified FROM bucket_objects
)
SELECT table_name, cutoff, count(origin) AS rows_before, count(*) FILTER (moment < cutoff) AS rows_deleted,
    rows_before - rows_deleted AS rows_kept, min(moment) FILTER (moment >= cutoff) AS oldest_kept
FROM rules LEFT JOIN times ON origin = table_name
GROUP BY table_name, cutoff
