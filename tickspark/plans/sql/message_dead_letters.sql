WITH messages AS (
    SELECT DISTINCT *, IF(json_valid(message_value), message_value, NULL)::JSON AS doc,
        TRY_CAST((doc -> '$.current_price_usd')::VARCHAR AS DOUBLE) AS price
    FROM topic_messages
)
SELECT topic, partition_id, message_offset,
    CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'invalid_format'
        WHEN NOT topic IN ('crypto-raw-data', 'crypto-processed-data') THEN 'unknown_topic'
        WHEN topic = 'crypto-raw-data' AND coalesce(price, 0) = 0 THEN 'missing_price' END AS reason,
    message_key, message_value, message_timestamp
FROM messages WHERE reason IS NOT NULL
