WITH runs AS (
    SELECT min(fetch_timestamp) AS began, date_trunc('hour', began) AS hour_start,
        count(*) FILTER (http_status = 200 AND len(json_keys(IF(json_valid(body), body, NULL)::JSON)) > 0) AS ticks
    FROM coin_responses GROUP BY run_id
), starts AS (
    SELECT clock, lag(clock) OVER (ORDER BY clock) AS earlier
    FROM generate_series(TIMESTAMPTZ '2025-01-11 18:00:00+00', TIMESTAMPTZ '2025-01-15 18:00:00+00', INTERVAL 2 DAY) AS s(clock)
), fates AS (
    SELECT *, coalesce(began > earlier, true) AS is_new, hour_start >= clock - INTERVAL 30 DAY AS is_kept,
        NOT is_kept AND (is_new OR hour_start >= earlier - INTERVAL 30 DAY) AS is_dropped
    FROM starts LEFT JOIN runs ON began <= clock
)
SELECT clock, count(began) FILTER (is_new) AS runs_loaded, coalesce(sum(ticks) FILTER (is_new), 0)::BIGINT AS ticks_loaded,
    count(DISTINCT hour_start) FILTER (is_dropped AND ticks > 0) AS partitions_dropped,
    coalesce(sum(ticks) FILTER (is_dropped), 0)::BIGINT AS ticks_dropped,
    coalesce(sum(ticks) FILTER (is_kept), 0)::BIGINT AS lake_ticks, min(hour_start) FILTER (is_kept AND ticks > 0) AS oldest_hour
FROM fates GROUP BY clock
