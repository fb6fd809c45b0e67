WITH messages AS (
    SELECT DISTINCT *, IF(json_valid(message_value), message_value, NULL)::JSON AS doc,
        TRY_CAST((doc -> '$.current_price_usd')::VARCHAR AS DOUBLE) AS price
    FROM topic_messages
), outcomes AS (
    SELECT message_timestamp, json_type(doc) IS NOT DISTINCT FROM 'OBJECT' AS is_object,
        topic = 'crypto-processed-data' OR (topic = 'crypto-raw-data' AND coalesce(price, 0) != 0) AS is_accepted
    FROM messages
)
SELECT count(*) FILTER (is_object AND is_accepted) AS messages_processed,
    count(*) FILTER (is_object AND NOT is_accepted) AS messages_failed, count(*) FILTER (NOT is_object) AS invalid_format,
    coalesce(100 * messages_processed / nullif(messages_processed + messages_failed, 0), 0) AS success_rate,
    max(message_timestamp) FILTER (is_object AND is_accepted) AS last_message_time
FROM outcomes
