WITH delays AS (
    SELECT *, (batch_timestamp AT TIME ZONE 'UTC')::DATE AS lake_day,
        (epoch_us(batch_timestamp) - epoch_us(fetch_timestamp)) / 1e6 AS delay
    FROM price_ticks
)
SELECT data_source, lake_day, count(*) AS tick_count, count(*) FILTER (delay > 300) AS late_ticks,
    count(*) FILTER (fetch_timestamp AT TIME ZONE 'UTC' < lake_day) AS from_earlier_days,
    count(*) FILTER (delay < 0) AS future_ticks, max(delay) AS max_delay_seconds
FROM delays GROUP BY data_source, lake_day
