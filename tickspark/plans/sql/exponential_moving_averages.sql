WITH RECURSIVE closes AS (
    SELECT symbol, date_trunc('hour', fetch_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
        first(current_price_usd ORDER BY fetch_timestamp DESC, tick_id) AS close_price
    FROM price_ticks WHERE symbol IS NOT NULL AND fetch_timestamp IS NOT NULL AND current_price_usd > 0
    GROUP BY ALL
), series AS MATERIALIZED (
    SELECT *, row_number() OVER hours AS step
    FROM closes WINDOW hours AS (PARTITION BY symbol ORDER BY hour_start)
), smoothed AS (
    SELECT *, close_price AS ema_12, close_price AS ema_26 FROM series WHERE step = 1
    UNION ALL
    SELECT series.*, ema_12 + 2 / 13 * (series.close_price - ema_12), ema_26 + 2 / 27 * (series.close_price - ema_26)
    FROM smoothed JOIN series ON series.symbol = smoothed.symbol AND series.step = smoothed.step + 1
)
SELECT symbol, hour_start, close_price, ema_12, ema_26 FROM smoothed
