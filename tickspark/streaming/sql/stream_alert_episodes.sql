WITH alerts AS (
    SELECT *, epoch_us(fetch_timestamp)
        - lag(epoch_us(fetch_timestamp)) OVER (PARTITION BY symbol ORDER BY fetch_timestamp) AS pause
    FROM price_ticks
    WHERE symbol IS NOT NULL AND fetch_timestamp IS NOT NULL AND current_price_usd != 0 AND abs(price_change_percentage_24h) > 10
), numbered AS (
    SELECT *, count(*) FILTER (pause >= 21600000000) OVER (PARTITION BY symbol ORDER BY fetch_timestamp) AS episode FROM alerts
)
SELECT symbol, min(fetch_timestamp) AS started_at, max(fetch_timestamp) AS ended_at, count(*) AS alert_count,
    max(abs(price_change_percentage_24h)) AS peak_percent
FROM numbered GROUP BY symbol, episode
