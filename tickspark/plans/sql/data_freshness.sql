SELECT symbol, max(fetch_timestamp) FILTER (fetch_timestamp <= TIMESTAMPTZ '2025-01-15 18:00:00+00') AS last_fetch,
    (epoch_us(TIMESTAMPTZ '2025-01-15 18:00:00+00') - epoch_us(last_fetch)) / 1e6 AS age_seconds,
    coalesce(age_seconds > 3600, true) AS is_stale,
    count(*) FILTER (fetch_timestamp > TIMESTAMPTZ '2025-01-15 18:00:00+00') AS future_ticks
FROM price_ticks WHERE symbol IS NOT NULL GROUP BY symbol
