WITH ticks AS (
    SELECT *, nullif(current_price_usd, 0) AS price, nullif(market_cap_usd, 0) AS cap, price_change_percentage_24h AS change
    FROM price_ticks
)
SELECT tick_id, symbol,
    CASE WHEN price < 0.01 THEN 'micro' WHEN price < 1 THEN 'low' WHEN price < 100 THEN 'medium'
        WHEN price < 1000 THEN 'high' WHEN price >= 1000 THEN 'ultra_high' END AS price_category,
    CASE WHEN cap < 1e6 THEN 'nano' WHEN cap < 1e8 THEN 'micro' WHEN cap < 1e9 THEN 'small'
        WHEN cap < 1e10 THEN 'medium' WHEN cap < 1e11 THEN 'large' WHEN cap >= 1e11 THEN 'mega' END AS market_cap_category,
    CASE WHEN abs(change) < 2 THEN 'low' WHEN abs(change) < 5 THEN 'medium'
        WHEN abs(change) < 10 THEN 'high' WHEN abs(change) >= 10 THEN 'extreme' END AS volatility_24h,
    IF(price IS NOT NULL, nullif(total_volume_usd, 0) / cap, NULL) AS volume_market_cap_ratio,
    100 * (ath - price) / nullif(ath, 0) AS distance_from_ath_percent,
    TIMESTAMPTZ '2025-01-15 18:00:00+00' AS enrichment_timestamp
FROM ticks
