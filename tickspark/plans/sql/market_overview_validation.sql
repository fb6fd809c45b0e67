SELECT overview_id, fetch_timestamp, len(reasons) = 0 AS is_valid, reasons FROM (
    SELECT *, list_filter([
        IF(fetch_timestamp IS NULL, 'missing_fetch_timestamp', NULL),
        IF(data_source IS NULL, 'missing_data_source', NULL),
        IF(total_market_cap_usd < 0, 'negative_market_cap', NULL),
        IF(total_volume_24h_usd < 0, 'negative_volume', NULL),
        IF(bitcoin_dominance_percentage < 0 OR bitcoin_dominance_percentage > 100, 'first_dominance_range', NULL),
        IF(ethereum_dominance_percentage < 0 OR ethereum_dominance_percentage > 100, 'second_dominance_range', NULL),
        IF(active_cryptocurrencies < 0, 'negative_active_count', NULL)
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM market_overviews
)
