WITH moves AS (
    SELECT *, 'price_move' AS alert_type, price_change_percentage_24h AS change_percent,
        (SELECT price_change_24h_percent FROM job_settings WHERE settings_id = 'default') AS threshold_percent
    FROM price_ticks
    UNION ALL
    SELECT *, 'market_cap_move', market_cap_change_percentage_24h,
        (SELECT market_cap_change_percent FROM job_settings WHERE settings_id = 'default')
    FROM price_ticks
)
SELECT tick_id, alert_type, coalesce(symbol, 'UNKNOWN') AS symbol, fetch_timestamp, change_percent, threshold_percent
FROM moves WHERE current_price_usd != 0 AND abs(change_percent) > threshold_percent
