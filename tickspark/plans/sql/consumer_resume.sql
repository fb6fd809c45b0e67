WITH messages AS (
    SELECT DISTINCT *, IF(json_valid(message_value), message_value, NULL)::JSON AS doc,
        TRY_CAST((doc -> '$.current_price_usd')::VARCHAR AS DOUBLE) AS price
    FROM topic_messages WHERE topic IN ('crypto-raw-data', 'crypto-processed-data')
), positions AS (
    SELECT topic, partition_id, arg_max(next_offset, commit_id) AS next_offset
    FROM consumer_commits WHERE consumer_group = 'archiver' GROUP BY ALL
)
SELECT topic, partition_id, message_offset, message_key,
    CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'invalid_format'
        WHEN topic = 'crypto-raw-data' AND coalesce(price, 0) = 0 THEN 'missing_price' ELSE 'processed' END AS status
FROM messages JOIN positions USING (topic, partition_id) WHERE message_offset >= next_offset
