WITH answers AS (
    SELECT *, IF(json_valid(body), body, NULL)::JSON AS doc FROM feed_responses WHERE endpoint = 'markets' AND http_status = 200
), lists AS (
    SELECT * EXCLUDE (doc), json_extract(doc, '$[*]') AS items FROM answers
    WHERE json_type(doc, '$') = 'ARRAY' AND list_bool_and([kind = 'OBJECT' FOR kind IN json_type(doc, '$[*]')])
), entries AS (
    SELECT response_id, fetch_timestamp, data_source, unnest(range(len(items)))::INT AS entry_index, unnest(items) AS doc
    FROM lists
)
SELECT response_id, entry_index,
    IF(json_type(doc, '$.id') = 'VARCHAR', doc ->> '$.id', NULL) AS coin_id,
    upper(coalesce(IF(json_type(doc, '$.symbol') = 'VARCHAR', doc ->> '$.symbol', NULL), '')) AS symbol,
    IF(json_type(doc, '$.name') = 'VARCHAR', doc ->> '$.name', NULL) AS name,
    TRY_CAST((doc -> '$.current_price')::VARCHAR AS DOUBLE) AS current_price_usd,
    trunc(TRY_CAST((doc -> '$.market_cap')::VARCHAR AS DOUBLE))::BIGINT AS market_cap_usd,
    TRY_CAST((doc -> '$.market_cap_rank')::VARCHAR AS DOUBLE)::INT AS market_cap_rank,
    trunc(TRY_CAST((doc -> '$.fully_diluted_valuation')::VARCHAR AS DOUBLE))::BIGINT AS fully_diluted_valuation,
    trunc(TRY_CAST((doc -> '$.total_volume')::VARCHAR AS DOUBLE))::BIGINT AS total_volume_usd,
    TRY_CAST((doc -> '$.high_24h')::VARCHAR AS DOUBLE) AS high_24h,
    TRY_CAST((doc -> '$.low_24h')::VARCHAR AS DOUBLE) AS low_24h,
    TRY_CAST((doc -> '$.price_change_24h')::VARCHAR AS DOUBLE) AS price_change_24h,
    TRY_CAST((doc -> '$.price_change_percentage_24h')::VARCHAR AS DOUBLE) AS price_change_percentage_24h,
    TRY_CAST((doc -> '$.price_change_percentage_7d_in_currency')::VARCHAR AS DOUBLE) AS price_change_percentage_7d,
    TRY_CAST((doc -> '$.price_change_percentage_30d_in_currency')::VARCHAR AS DOUBLE) AS price_change_percentage_30d,
    trunc(TRY_CAST((doc -> '$.market_cap_change_24h')::VARCHAR AS DOUBLE))::BIGINT AS market_cap_change_24h,
    TRY_CAST((doc -> '$.market_cap_change_percentage_24h')::VARCHAR AS DOUBLE) AS market_cap_change_percentage_24h,
    TRY_CAST((doc -> '$.circulating_supply')::VARCHAR AS DOUBLE) AS circulating_supply,
    TRY_CAST((doc -> '$.total_supply')::VARCHAR AS DOUBLE) AS total_supply,
    TRY_CAST((doc -> '$.max_supply')::VARCHAR AS DOUBLE) AS max_supply,
    TRY_CAST((doc -> '$.ath')::VARCHAR AS DOUBLE) AS ath,
    TRY_CAST((doc -> '$.ath_change_percentage')::VARCHAR AS DOUBLE) AS ath_change_percentage,
    TRY_CAST(regexp_extract((doc ->> '$.ath_date') || 'Z', '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d))Z?$', 1) AS TIMESTAMPTZ) AS ath_date,
    TRY_CAST((doc -> '$.atl')::VARCHAR AS DOUBLE) AS atl,
    TRY_CAST((doc -> '$.atl_change_percentage')::VARCHAR AS DOUBLE) AS atl_change_percentage,
    TRY_CAST(regexp_extract((doc ->> '$.atl_date') || 'Z', '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d))Z?$', 1) AS TIMESTAMPTZ) AS atl_date,
    TRY_CAST(regexp_extract((doc ->> '$.last_updated') || 'Z', '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d))Z?$', 1) AS TIMESTAMPTZ) AS last_updated,
    coalesce(IF(json_type(doc, '$.sparkline_in_7d.price') = 'ARRAY', [TRY_CAST(point::VARCHAR AS DOUBLE) FOR point IN json_extract(doc, '$.sparkline_in_7d.price[*]')], NULL), []) AS sparkline_7d,
    data_source, fetch_timestamp
FROM entries
