WITH latest AS (
    SELECT * FROM price_ticks WHERE symbol IS NOT NULL AND fetch_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetch_timestamp DESC, tick_id) = 1
), overview AS (
    SELECT * FROM market_overviews WHERE fetch_timestamp IS NOT NULL ORDER BY fetch_timestamp DESC, overview_id LIMIT 1
)
SELECT (SELECT count(DISTINCT symbol) FROM price_ticks) AS symbols_tracked,
    (SELECT total_market_cap_usd FROM overview) AS global_market_cap_usd,
    (SELECT total_volume_24h_usd FROM overview) AS global_volume_24h_usd,
    (SELECT bitcoin_dominance_percentage FROM overview) AS bitcoin_dominance,
    (SELECT market_cap_change_percentage_24h FROM overview) AS market_cap_change_24h,
    avg(price_change_percentage_24h) AS average_price_change_24h,
    sum(coalesce(market_cap_usd, 0))::BIGINT AS tracked_total_market_cap,
    sum(coalesce(total_volume_usd, 0))::BIGINT AS tracked_total_volume,
    TIMESTAMPTZ '2025-01-15 18:00:00+00' AS last_updated
FROM latest WHERE price_change_percentage_24h IS NOT NULL
