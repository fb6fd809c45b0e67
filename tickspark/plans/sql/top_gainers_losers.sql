WITH latest AS (
    SELECT * FROM price_ticks WHERE symbol IS NOT NULL AND fetch_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetch_timestamp DESC, tick_id) = 1
)
SELECT IF(price_change_percentage_24h > 0, 'gainer', 'loser') AS side,
    row_number() OVER (PARTITION BY side ORDER BY abs(price_change_percentage_24h) DESC, symbol)::INT AS place,
    symbol, name, current_price_usd, price_change_percentage_24h, fetch_timestamp
FROM latest WHERE price_change_percentage_24h != 0 QUALIFY place <= 10
