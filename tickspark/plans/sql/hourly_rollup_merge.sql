WITH incoming AS (
    SELECT * REPLACE (TRY_CAST(regexp_extract(fetch_timestamp || 'Z', '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d))Z?$', 1) AS TIMESTAMPTZ) AS fetch_timestamp)
    FROM incoming_ticks
), ticks AS (
    SELECT * FROM (SELECT * FROM price_ticks UNION ALL BY NAME SELECT * EXCLUDE (ath_date, atl_date, last_updated) FROM incoming)
    WHERE symbol IS NOT NULL AND fetch_timestamp IS NOT NULL
    QUALIFY record_id IS NULL OR data_source IS NULL
        OR row_number() OVER (PARTITION BY symbol, fetch_timestamp, data_source ORDER BY record_id NULLS FIRST) = 1
)
SELECT symbol, date_trunc('hour', fetch_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    IF(count(tick_id) > 0, 'updated', 'inserted') AS merge_action, count(record_id) AS ticks_added,
    avg(current_price_usd) AS avg_price, max(current_price_usd) AS max_price, min(current_price_usd) AS min_price,
    avg(total_volume_usd) AS avg_volume, count(*) AS data_points, max(fetch_timestamp) AS last_updated
FROM ticks GROUP BY ALL HAVING ticks_added > 0
