WITH lake AS (
    SELECT *, batch_timestamp AT TIME ZONE 'UTC' AS processed,
        year(processed)::INT AS year, month(processed)::INT AS month, day(processed)::INT AS day, hour(processed)::INT AS hour
    FROM incoming_ticks
)
SELECT record_id, symbol, current_price_usd,
    TRY_CAST(regexp_extract(fetch_timestamp || 'Z', '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d))Z?$', 1) AS TIMESTAMPTZ) AS fetch_timestamp,
    TRY_CAST(regexp_extract(last_updated || 'Z', '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d))Z?$', 1) AS TIMESTAMPTZ) AS last_updated,
    TRY_CAST(regexp_extract(ath_date || 'Z', '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d))Z?$', 1) AS TIMESTAMPTZ) AS ath_date,
    TRY_CAST(regexp_extract(atl_date || 'Z', '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d))Z?$', 1) AS TIMESTAMPTZ) AS atl_date,
    batch_timestamp, 'batch' AS data_type, strftime(processed, '%Y-%m-%d') AS partition_date,
    strftime(processed, '%H') AS partition_hour, NULL::DOUBLE AS high_24h, year, month, day, hour
FROM lake
