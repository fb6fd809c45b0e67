WITH ticks AS (
    SELECT *, date_trunc('hour', fetch_timestamp) AS own_hour FROM price_ticks
    WHERE symbol IS NOT NULL AND fetch_timestamp IS NOT NULL
), prices AS (
    SELECT symbol, own_hour AS hour_start, current_price_usd AS price_usd, 'tick' AS origin, tick_id, fetch_timestamp FROM ticks
    UNION ALL
    SELECT symbol, own_hour - to_hours(len(sparkline_7d) - generate_subscripts(sparkline_7d, 1)), unnest(sparkline_7d),
        'sparkline', tick_id, fetch_timestamp
    FROM ticks
)
SELECT * EXCLUDE (fetch_timestamp) FROM prices WHERE price_usd > 0
QUALIFY row_number() OVER (PARTITION BY symbol, hour_start ORDER BY origin DESC, fetch_timestamp DESC, tick_id) = 1
