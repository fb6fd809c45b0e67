WITH latest AS (
    SELECT * FROM price_ticks WHERE symbol IS NOT NULL AND fetch_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetch_timestamp DESC, tick_id) = 1
)
SELECT symbol, tick_id, name, current_price_usd, market_cap_usd, total_volume_usd, price_change_percentage_24h,
    market_cap_rank, fetch_timestamp, data_source
FROM latest ORDER BY market_cap_rank NULLS FIRST, symbol
