WITH ticks AS (
    SELECT symbol, tick_id, fetch_timestamp, current_price_usd AS price,
        max(price) OVER (PARTITION BY symbol ORDER BY fetch_timestamp, tick_id) AS peak, 100 * (peak - price) / peak AS drawdown
    FROM price_ticks WHERE symbol IS NOT NULL AND fetch_timestamp IS NOT NULL AND current_price_usd > 0
), troughs AS (
    SELECT * FROM ticks QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, fetch_timestamp, tick_id) = 1
)
SELECT symbol, drawdown AS max_drawdown_percent, peak AS peak_price,
    (SELECT min(fetch_timestamp) FROM ticks WHERE ticks.symbol = troughs.symbol AND ticks.price = troughs.peak) AS peak_at,
    price AS trough_price, fetch_timestamp AS trough_at
FROM troughs
