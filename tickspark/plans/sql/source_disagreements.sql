WITH quotes AS (
    SELECT symbol, fetch_timestamp, data_source, current_price_usd AS price FROM price_ticks
    WHERE symbol IS NOT NULL AND fetch_timestamp IS NOT NULL AND data_source IS NOT NULL AND price > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, fetch_timestamp, data_source ORDER BY tick_id) = 1
)
SELECT symbol, fetch_timestamp, count(*) AS sources,
    first(data_source ORDER BY price, data_source) AS low_source, min(price) AS low_price,
    last(data_source ORDER BY price, data_source) AS high_source, max(price) AS high_price,
    100 * (high_price - low_price) / low_price AS spread_percent
FROM quotes GROUP BY symbol, fetch_timestamp HAVING high_price > low_price
