WITH latest AS (
    SELECT * FROM price_ticks WHERE (batch_timestamp AT TIME ZONE 'UTC')::DATE = DATE '2025-01-15'
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetch_timestamp DESC NULLS LAST, tick_id) = 1
), tiers (market_cap_category, lower_bound) AS (
    -- Tier names with the cap in US dollars at which each begins.
    VALUES ('Micro (<$1M)', '-inf'::DOUBLE), ('Small ($1M-$100M)', 1e6), ('Medium ($100M-$1B)', 1e8),
        ('Large ($1B-$10B)', 1e9), ('Mega (>$10B)', 1e10)
)
SELECT market_cap_category, count(*) AS coin_count, sum(market_cap_usd)::BIGINT AS total_market_cap,
    avg(market_cap_usd) AS avg_market_cap
FROM latest ASOF JOIN tiers ON market_cap_usd >= lower_bound
GROUP BY ALL ORDER BY total_market_cap DESC, market_cap_category
