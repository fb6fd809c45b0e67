WITH ticks AS (
    SELECT *, symbol IS NOT NULL AND fetch_timestamp IS NOT NULL
        AND coalesce(least(current_price_usd, market_cap_usd, total_volume_usd, market_cap_rank - 1) >= 0, true) AS is_valid,
        data_source IS NOT NULL
            AND row_number() OVER (PARTITION BY is_valid, symbol, fetch_timestamp, data_source ORDER BY tick_id) > 1 AS is_copy
    FROM price_ticks
), latest AS (
    SELECT * FROM ticks WHERE is_valid AND NOT is_copy
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetch_timestamp DESC, tick_id) = 1
), overviews AS (
    SELECT fetch_timestamp IS NOT NULL AND data_source IS NOT NULL
        AND coalesce(least(total_market_cap_usd, total_volume_24h_usd, active_cryptocurrencies,
        bitcoin_dominance_percentage, 100 - bitcoin_dominance_percentage,
        ethereum_dominance_percentage, 100 - ethereum_dominance_percentage) >= 0, true) AS is_valid
    FROM market_overviews
), metrics AS (
    SELECT run_timestamp IS NOT NULL AND coalesce(least(messages_sent, records_stored, records_uploaded) >= 0, true)
        AND NOT coalesce(messages_sent > 0 AND records_stored > messages_sent AND records_uploaded > messages_sent, false) AS is_valid
    FROM run_metrics
)
SELECT 'prices' AS object_name, count(*) FILTER (is_valid AND NOT is_copy) AS row_count,
    count(*) FILTER (NOT is_valid) AS rows_rejected, count(*) FILTER (is_valid AND is_copy) AS rows_duplicate
FROM ticks
UNION ALL SELECT 'overviews', count(*) FILTER (is_valid), count(*) FILTER (NOT is_valid), 0 FROM overviews
UNION ALL SELECT 'metrics', count(*) FILTER (is_valid), count(*) FILTER (NOT is_valid), 0 FROM metrics
UNION ALL SELECT 'latest_prices', count(*), 0, 0 FROM latest
UNION ALL SELECT 'top_movers_24h', least(count(price_change_percentage_24h), 20), 0, 0 FROM latest
