WITH latest AS (
    SELECT * FROM price_ticks WHERE (batch_timestamp AT TIME ZONE 'UTC')::DATE = DATE '2025-01-15'
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetch_timestamp DESC NULLS LAST, tick_id) = 1
)
SELECT row_number() OVER (ORDER BY abs(price_change_percentage_24h) DESC, symbol NULLS LAST)::INT AS place,
    symbol, name, current_price_usd, price_change_percentage_24h, market_cap_usd, total_volume_usd
FROM latest WHERE price_change_percentage_24h IS NOT NULL ORDER BY place
