WITH attempts AS (
    SELECT *, state = 'success'
        AND row_number() OVER (PARTITION BY run_id, task ORDER BY try_number DESC, attempt_id DESC) = 1 AS counts
    FROM task_attempts
), runs AS (
    SELECT run_id, min(run_timestamp) AS run_timestamp,
        coalesce(max(record_count) FILTER (counts AND task = 'publish'), 0) AS messages_sent,
        coalesce(max(record_count) FILTER (counts AND task = 'store'), 0) AS records_stored,
        coalesce(max(record_count) FILTER (counts AND task = 'upload'), 0) AS records_uploaded,
        IF(count(*) FILTER (counts AND task = 'upload') > 0, 'success', 'failed') AS upload_status
    FROM attempts GROUP BY run_id
)
SELECT *, IF(messages_sent > 0, 100.0::DOUBLE * least(coalesce(records_stored, 0), coalesce(records_uploaded, 0)) / messages_sent, 0) AS success_rate,
    least(messages_sent, records_stored, records_uploaded) >= 0 AND success_rate <= 100 AS stored
FROM runs
