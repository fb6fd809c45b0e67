WITH overviews AS (
    SELECT overview_id, fetch_timestamp AS observed_at, total_market_cap_usd FROM market_overviews
    WHERE fetch_timestamp IS NOT NULL AND total_market_cap_usd > 0
    QUALIFY row_number() OVER (PARTITION BY fetch_timestamp ORDER BY overview_id) = 1
), in_force AS (
    SELECT tick_id, overviews.* FROM price_ticks ASOF JOIN overviews ON fetch_timestamp >= observed_at
    WHERE epoch_us(fetch_timestamp) - epoch_us(observed_at) <= 86400000000
)
SELECT tick_id, symbol, fetch_timestamp, overview_id, total_market_cap_usd,
    100 * market_cap_usd::DOUBLE / total_market_cap_usd AS share_percent
FROM price_ticks LEFT JOIN in_force USING (tick_id) WHERE fetch_timestamp IS NOT NULL AND market_cap_usd > 0
