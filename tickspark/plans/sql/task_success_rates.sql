WITH timed AS (
    SELECT *, IF(state = 'success' AND ended_at >= started_at, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6, NULL) AS seconds
    FROM task_attempts
)
SELECT task, (run_timestamp AT TIME ZONE 'UTC')::DATE AS run_date, count(*) AS attempts,
    count(*) FILTER (state = 'success') AS succeeded, count(*) FILTER (state = 'failed') AS failed,
    count(*) FILTER (try_number > 1) AS retries, coalesce(100 * succeeded / nullif(succeeded + failed, 0), 0) AS success_rate,
    avg(seconds) AS avg_seconds, max(seconds) AS max_seconds
FROM timed GROUP BY task, run_date
