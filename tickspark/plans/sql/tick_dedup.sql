SELECT tick_id, symbol, fetch_timestamp, data_source, current_price_usd, price_change_percentage_24h, count(*) OVER same AS copies
FROM price_ticks
WINDOW same AS (PARTITION BY symbol, fetch_timestamp, data_source,
    IF(symbol IS NULL OR fetch_timestamp IS NULL OR data_source IS NULL, tick_id, NULL))
QUALIFY tick_id = min(tick_id) OVER same
