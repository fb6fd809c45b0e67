SELECT topic, partition_id, min(message_offset) AS first_offset, max(message_offset) + 1 AS next_offset,
    count(DISTINCT message_offset) AS message_count
FROM topic_messages WHERE topic IN ('crypto-raw-data', 'crypto-processed-data') GROUP BY ALL
