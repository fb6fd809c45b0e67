WITH messages AS (
    SELECT DISTINCT *, IF(json_valid(message_value), message_value, NULL)::JSON AS doc,
        TRY_CAST((doc -> '$.current_price_usd')::VARCHAR AS DOUBLE) AS price
    FROM topic_messages WHERE topic = 'crypto-raw-data'
)
SELECT partition_id, message_offset,
    IF(json_type(doc, '$.symbol') = 'VARCHAR', doc ->> '$.symbol', NULL) AS symbol,
    price AS current_price_usd,
    trunc(TRY_CAST((doc -> '$.market_cap_usd')::VARCHAR AS DOUBLE))::BIGINT AS market_cap_usd,
    trunc(TRY_CAST((doc -> '$.total_volume_usd')::VARCHAR AS DOUBLE))::BIGINT AS total_volume_usd,
    TRY_CAST((doc -> '$.price_change_percentage_24h')::VARCHAR AS DOUBLE) AS price_change_percentage_24h,
    IF(json_type(doc, '$.data_source') = 'VARCHAR', doc ->> '$.data_source', NULL) AS data_source,
    IF(json_type(doc, '$.fetch_method') = 'VARCHAR', doc ->> '$.fetch_method', NULL) AS fetch_method,
    coalesce(
        TRY_CAST(regexp_extract((doc ->> '$.fetch_timestamp') || 'Z', '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d))Z?$', 1) AS TIMESTAMPTZ),
        TRY_CAST(regexp_extract((doc ->> '$.producer_timestamp') || 'Z', '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d))Z?$', 1) AS TIMESTAMPTZ),
        message_timestamp) AS observed_at
FROM messages WHERE price != 0
