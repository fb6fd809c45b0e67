SELECT symbol, tick_id, fetch_timestamp, current_price_usd, price_change_percentage_24h, market_cap_rank,
    count(*) OVER (PARTITION BY symbol) AS ticks_seen
FROM price_ticks WHERE symbol IS NOT NULL AND fetch_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetch_timestamp DESC, tick_id) = 1
