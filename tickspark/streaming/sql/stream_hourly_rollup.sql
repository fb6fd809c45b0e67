WITH messages AS (
    SELECT DISTINCT *, IF(json_valid(message_value), message_value, NULL)::JSON AS doc,
        TRY_CAST((doc -> '$.current_price_usd')::VARCHAR AS DOUBLE) AS price
    FROM topic_messages WHERE topic = 'crypto-raw-data'
), ticks AS (
    SELECT IF(json_type(doc, '$.symbol') = 'VARCHAR', doc ->> '$.symbol', NULL) AS symbol, price AS current_price_usd,
        TRY_CAST((doc -> '$.total_volume_usd')::VARCHAR AS DOUBLE) AS total_volume_usd,
        coalesce(
            TRY_CAST(regexp_extract((doc ->> '$.fetch_timestamp') || 'Z', '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d))Z?$', 1) AS TIMESTAMPTZ),
            TRY_CAST(regexp_extract((doc ->> '$.producer_timestamp') || 'Z', '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d))Z?$', 1) AS TIMESTAMPTZ)
        ) AS fetch_timestamp
    FROM messages WHERE price != 0
)
SELECT symbol, date_trunc('hour', fetch_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    avg(current_price_usd) AS avg_price, max(current_price_usd) AS max_price, min(current_price_usd) AS min_price,
    avg(total_volume_usd) AS avg_volume, count(*) AS data_points, max(fetch_timestamp) AS last_updated
FROM ticks WHERE symbol IS NOT NULL AND fetch_timestamp IS NOT NULL
GROUP BY ALL
