WITH answers AS (
    SELECT *, IF(json_valid(body), body, NULL)::JSON AS doc,
        coalesce(http_status = 200 AND len(json_keys(doc)) > 0, false) AS is_usable
    FROM coin_responses
)
SELECT response_id,
    IF(json_type(doc, '$.id') = 'VARCHAR', doc ->> '$.id', NULL) AS coin_id,
    upper(coalesce(IF(json_type(doc, '$.symbol') = 'VARCHAR', doc ->> '$.symbol', NULL), '')) AS symbol,
    IF(json_type(doc, '$.name') = 'VARCHAR', doc ->> '$.name', NULL) AS name,
    TRY_CAST((doc -> '$.market_data.current_price.usd')::VARCHAR AS DOUBLE) AS current_price_usd,
    trunc(TRY_CAST((doc -> '$.market_data.market_cap.usd')::VARCHAR AS DOUBLE))::BIGINT AS market_cap_usd,
    trunc(TRY_CAST((doc -> '$.market_data.total_volume.usd')::VARCHAR AS DOUBLE))::BIGINT AS total_volume_usd,
    TRY_CAST((doc -> '$.market_data.price_change_24h')::VARCHAR AS DOUBLE) AS price_change_24h,
    TRY_CAST((doc -> '$.market_data.price_change_percentage_24h')::VARCHAR AS DOUBLE) AS price_change_percentage_24h,
    TRY_CAST((doc -> '$.market_data.price_change_percentage_7d')::VARCHAR AS DOUBLE) AS price_change_percentage_7d,
    TRY_CAST((doc -> '$.market_data.price_change_percentage_30d')::VARCHAR AS DOUBLE) AS price_change_percentage_30d,
    TRY_CAST((doc -> '$.market_cap_rank')::VARCHAR AS DOUBLE)::INT AS market_cap_rank,
    TRY_CAST((doc -> '$.market_data.circulating_supply')::VARCHAR AS DOUBLE) AS circulating_supply,
    TRY_CAST((doc -> '$.market_data.total_supply')::VARCHAR AS DOUBLE) AS total_supply,
    TRY_CAST((doc -> '$.market_data.max_supply')::VARCHAR AS DOUBLE) AS max_supply,
    TRY_CAST((doc -> '$.market_data.ath.usd')::VARCHAR AS DOUBLE) AS ath,
    TRY_CAST(regexp_extract((doc ->> '$.market_data.ath_date.usd') || 'Z', '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d))Z?$', 1) AS TIMESTAMPTZ) AS ath_date,
    TRY_CAST((doc -> '$.market_data.atl.usd')::VARCHAR AS DOUBLE) AS atl,
    TRY_CAST(regexp_extract((doc ->> '$.market_data.atl_date.usd') || 'Z', '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d))Z?$', 1) AS TIMESTAMPTZ) AS atl_date,
    TRY_CAST(regexp_extract((doc ->> '$.last_updated') || 'Z', '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d))Z?$', 1) AS TIMESTAMPTZ) AS last_updated,
    data_source,
    fetch_timestamp,
    coalesce(
        IF(json_type(doc, '$.market_data.sparkline_7d.price') = 'ARRAY', [TRY_CAST(point::VARCHAR AS DOUBLE) FOR point IN json_extract(doc, '$.market_data.sparkline_7d.price[*]')], NULL),
        IF(json_type(doc, '$.market_data.sparkline_in_7d.price') = 'ARRAY', [TRY_CAST(point::VARCHAR AS DOUBLE) FOR point IN json_extract(doc, '$.market_data.sparkline_in_7d.price[*]')], NULL),
        []) AS sparkline_7d,
    100 * (ath - nullif(current_price_usd, 0)) / nullif(ath, 0) AS distance_from_ath_percent
FROM answers WHERE is_usable
