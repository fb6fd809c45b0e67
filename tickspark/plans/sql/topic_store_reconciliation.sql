WITH messages AS (
    SELECT DISTINCT *, IF(json_valid(message_value), message_value, NULL)::JSON AS doc,
        TRY_CAST((doc -> '$.current_price_usd')::VARCHAR AS DOUBLE) AS price
    FROM topic_messages WHERE topic = 'crypto-raw-data'
), published AS (
    SELECT partition_id, message_offset, IF(json_type(doc, '$.symbol') = 'VARCHAR', doc ->> '$.symbol', NULL) AS symbol,
        TRY_CAST(regexp_extract((doc ->> '$.fetch_timestamp') || 'Z', '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d))Z?$', 1) AS TIMESTAMPTZ) AS fetch_timestamp,
        IF(json_type(doc, '$.data_source') = 'VARCHAR', doc ->> '$.data_source', NULL) AS data_source, price AS message_price
    FROM messages
), twins AS (
    SELECT * FROM price_ticks QUALIFY row_number() OVER (PARTITION BY symbol, fetch_timestamp, data_source ORDER BY tick_id) = 1
)
SELECT published.*, tick_id, current_price_usd AS stored_price,
    CASE WHEN tick_id IS NULL THEN 'missing'
        WHEN message_price IS NOT DISTINCT FROM stored_price THEN 'matched' ELSE 'price_differs' END AS status
FROM published LEFT JOIN twins USING (symbol, fetch_timestamp, data_source)
WHERE symbol IS NOT NULL AND fetch_timestamp IS NOT NULL AND data_source IS NOT NULL
