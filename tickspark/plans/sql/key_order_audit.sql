WITH delays AS (
    SELECT *, (max(epoch_us(message_timestamp)) OVER earlier - epoch_us(message_timestamp)) / 1e6 AS delay
    FROM (SELECT DISTINCT * FROM topic_messages WHERE message_key IS NOT NULL)
    WINDOW earlier AS (
        PARTITION BY topic, message_key, partition_id ORDER BY message_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT topic, message_key, count(*) AS message_count, count(DISTINCT partition_id)::INT AS partitions_used,
    count(*) FILTER (delay > 0) AS out_of_order, greatest(max(delay), 0) AS worst_delay_seconds,
    partitions_used = 1 AND out_of_order = 0 AS is_ordered
FROM delays GROUP BY topic, message_key
