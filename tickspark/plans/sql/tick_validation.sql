SELECT tick_id, symbol, fetch_timestamp, data_source, reasons FROM (
    SELECT *, list_filter([
        IF(symbol IS NULL, 'missing_symbol', NULL),
        IF(fetch_timestamp IS NULL, 'missing_fetch_timestamp', NULL),
        IF(current_price_usd < 0, 'negative_price', NULL),
        IF(market_cap_usd < 0, 'negative_market_cap', NULL),
        IF(total_volume_usd < 0, 'negative_volume', NULL),
        IF(market_cap_rank < 1, 'rank_below_one', NULL)
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM price_ticks
) WHERE len(reasons) > 0
