SELECT symbol, avg(current_price_usd) AS avg_price, stddev_samp(current_price_usd) AS price_volatility,
    100 * price_volatility / nullif(avg_price, 0) AS volatility_percent
FROM price_ticks WHERE (batch_timestamp AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2025-01-14' AND DATE '2025-01-31'
GROUP BY symbol ORDER BY volatility_percent DESC NULLS LAST, symbol NULLS FIRST
