SELECT CASE WHEN market_cap_usd < 1e9 THEN 'Small Cap' WHEN market_cap_usd < 1e10 THEN 'Mid Cap' ELSE 'Large Cap' END AS market_cap_category,
    count(*) AS coin_count, sum(market_cap_usd)::DECIMAL(38, 0) AS total_market_cap
FROM price_ticks WHERE (batch_timestamp AT TIME ZONE 'UTC')::DATE = DATE '2025-01-15'
GROUP BY ALL
