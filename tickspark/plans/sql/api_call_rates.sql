WITH minutes AS (
    SELECT date_trunc('minute', fetch_timestamp AT TIME ZONE 'UTC') AS minute,
        count(*) AS made, count(*) FILTER (http_status = 429) AS refused
    FROM (SELECT * FROM coin_responses UNION ALL BY NAME SELECT * FROM feed_responses)
    GROUP BY ALL
)
SELECT date_trunc('hour', minute) AT TIME ZONE 'UTC' AS hour_start, sum(made)::BIGINT AS calls,
    sum(refused)::BIGINT AS throttled, max(made) AS peak_per_minute, count(*) FILTER (made > 100) AS minutes_over_limit
FROM minutes GROUP BY ALL
