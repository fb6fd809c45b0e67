WITH RECURSIVE closes AS (
    SELECT symbol, date_trunc('hour', fetch_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
        first(current_price_usd ORDER BY fetch_timestamp DESC, tick_id) AS close_price
    FROM price_ticks WHERE symbol IS NOT NULL AND fetch_timestamp IS NOT NULL AND current_price_usd > 0
    GROUP BY ALL
), series AS MATERIALIZED (
    SELECT *, row_number() OVER hours AS step, close_price - lag(close_price) OVER hours AS move
    FROM closes WINDOW hours AS (PARTITION BY symbol ORDER BY hour_start)
), smoothed AS (
    SELECT symbol, 15::BIGINT AS step, avg(greatest(move, 0)) AS gain, avg(greatest(-move, 0)) AS loss
    FROM series WHERE series.step BETWEEN 2 AND 15 GROUP BY symbol
    UNION ALL
    SELECT series.symbol, series.step, (13 * gain + greatest(move, 0)) / 14, (13 * loss + greatest(-move, 0)) / 14
    FROM smoothed JOIN series ON series.symbol = smoothed.symbol AND series.step = smoothed.step + 1
)
SELECT symbol, hour_start, close_price, IF(gain + loss = 0, 50, 100 * gain / (gain + loss)) AS rsi
FROM series LEFT JOIN smoothed USING (symbol, step)
