WITH messages AS (
    SELECT DISTINCT *, IF(json_valid(message_value), message_value, NULL)::JSON AS doc,
        TRY_CAST((doc -> '$.current_price_usd')::VARCHAR AS DOUBLE) AS price
    FROM topic_messages WHERE topic = 'crypto-raw-data'
)
SELECT partition_id, message_offset, coalesce(IF(json_type(doc, '$.symbol') = 'VARCHAR', doc ->> '$.symbol', NULL), 'UNKNOWN') AS symbol,
    TRY_CAST((doc -> '$.price_change_percentage_24h')::VARCHAR AS DOUBLE) AS price_change_percentage_24h,
    printf('ALERT: %s has %.2f%% price change in 24h', symbol, price_change_percentage_24h) AS alert_text, message_timestamp
FROM messages WHERE price != 0 AND abs(price_change_percentage_24h) > 10
