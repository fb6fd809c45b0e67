WITH ticks AS (
    SELECT * FROM price_ticks WHERE symbol IS NOT NULL AND fetch_timestamp IS NOT NULL AND current_price_usd > 0 AND market_cap_usd > 0
), largest AS (
    SELECT symbol FROM ticks GROUP BY symbol ORDER BY first(market_cap_usd ORDER BY fetch_timestamp DESC, tick_id) DESC, symbol LIMIT 100
), closes AS (
    SELECT symbol, (fetch_timestamp AT TIME ZONE 'UTC')::DATE AS trade_date,
        first(current_price_usd ORDER BY fetch_timestamp DESC, tick_id) AS price
    FROM ticks SEMI JOIN largest USING (symbol) GROUP BY ALL
), gains AS (
    SELECT today.symbol, today.trade_date, today.price / yesterday.price - 1 AS gain
    FROM closes today JOIN closes yesterday ON yesterday.symbol = today.symbol AND yesterday.trade_date = today.trade_date - 1
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*)::INT AS common_days,
    IF(min(a.gain) < max(a.gain) AND min(b.gain) < max(b.gain), corr(a.gain, b.gain), NULL) AS correlation
FROM gains a JOIN gains b ON a.trade_date = b.trade_date AND a.symbol < b.symbol
GROUP BY ALL HAVING count(*) >= 5
