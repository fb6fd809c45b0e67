WITH messages AS (
    SELECT DISTINCT *, IF(json_valid(message_value), message_value, NULL)::JSON AS doc,
        TRY_CAST((doc -> '$.current_price_usd')::VARCHAR AS DOUBLE) AS price
    FROM topic_messages WHERE topic = 'crypto-raw-data'
), ticks AS (
    SELECT *, nullif(TRY_CAST((doc -> '$.market_cap_usd')::VARCHAR AS DOUBLE), 0) AS cap,
        nullif(TRY_CAST((doc -> '$.total_volume_usd')::VARCHAR AS DOUBLE), 0) AS volume,
        TRY_CAST((doc -> '$.price_change_percentage_24h')::VARCHAR AS DOUBLE) AS change
    FROM messages WHERE price != 0
)
SELECT partition_id, message_offset, message_key, message_timestamp,
    coalesce(IF(json_type(doc, '$.symbol') = 'VARCHAR', doc ->> '$.symbol', NULL), 'UNKNOWN') AS symbol, price AS current_price_usd,
    CASE WHEN price < 0.01 THEN 'micro' WHEN price < 1 THEN 'low' WHEN price < 100 THEN 'medium'
        WHEN price < 1000 THEN 'high' WHEN price >= 1000 THEN 'ultra_high' END AS price_category,
    CASE WHEN cap < 1e6 THEN 'nano' WHEN cap < 1e8 THEN 'micro' WHEN cap < 1e9 THEN 'small'
        WHEN cap < 1e10 THEN 'medium' WHEN cap < 1e11 THEN 'large' WHEN cap >= 1e11 THEN 'mega' END AS market_cap_category,
    CASE WHEN abs(change) < 2 THEN 'low' WHEN abs(change) < 5 THEN 'medium'
        WHEN abs(change) < 10 THEN 'high' WHEN abs(change) >= 10 THEN 'extreme' END AS volatility_24h,
    volume / cap AS volume_market_cap_ratio, coalesce(abs(change) > 10, false) AS is_alert
FROM ticks
