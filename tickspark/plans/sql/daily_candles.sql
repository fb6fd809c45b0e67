WITH candles AS (
    SELECT symbol, (fetch_timestamp AT TIME ZONE 'UTC')::DATE AS trade_date,
        first(current_price_usd ORDER BY fetch_timestamp, tick_id) AS open_price,
        max(current_price_usd) AS high_price, min(current_price_usd) AS low_price,
        first(current_price_usd ORDER BY fetch_timestamp DESC, tick_id) AS close_price, count(*) AS data_points
    FROM price_ticks WHERE symbol IS NOT NULL AND fetch_timestamp IS NOT NULL AND current_price_usd > 0
    GROUP BY ALL
)
SELECT today.*, 100 * (today.close_price - yesterday.close_price) / yesterday.close_price AS return_percent
FROM candles today LEFT JOIN candles yesterday ON yesterday.symbol = today.symbol AND yesterday.trade_date = today.trade_date - 1
