SELECT run_id, task, run_timestamp, try_number, coalesce(ended_at, started_at) AS failed_at,
    count(*) FILTER (state = 'failed') OVER (PARTITION BY run_id, task) AS failed_attempts, try_number >= 4 AS retries_exhausted
FROM task_attempts
QUALIFY row_number() OVER (PARTITION BY run_id, task ORDER BY try_number DESC, attempt_id DESC) = 1 AND state = 'failed'
