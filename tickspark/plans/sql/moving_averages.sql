SELECT tick_id, symbol, fetch_timestamp, current_price_usd,
    IF(count(*) OVER last_ticks = 12, avg(current_price_usd) OVER last_ticks, NULL) AS average_12,
    avg(current_price_usd) OVER last_day AS average_24h, count(*) OVER last_day AS ticks_24h
FROM price_ticks WHERE symbol IS NOT NULL AND fetch_timestamp IS NOT NULL AND current_price_usd > 0
WINDOW last_ticks AS (PARTITION BY symbol ORDER BY fetch_timestamp, tick_id ROWS 11 PRECEDING),
    last_day AS (PARTITION BY symbol ORDER BY epoch_us(fetch_timestamp) RANGE 86399999999 PRECEDING)
