WITH positions AS (
    SELECT consumer_group, topic, partition_id, next_offset AS committed_offset, committed_at FROM consumer_commits
    QUALIFY row_number() OVER (PARTITION BY consumer_group, topic, partition_id ORDER BY commit_id DESC) = 1
)
SELECT consumer_group, topic, partition_id, committed_offset, committed_at, max(message_offset) + 1 AS end_offset,
    greatest(end_offset - committed_offset, 0) AS offset_lag,
    count(DISTINCT message_offset) FILTER (message_offset >= committed_offset) AS unread_messages,
    min(message_timestamp) FILTER (message_offset >= committed_offset) AS oldest_unread_at
FROM positions LEFT JOIN topic_messages USING (topic, partition_id)
GROUP BY consumer_group, topic, partition_id, committed_offset, committed_at
