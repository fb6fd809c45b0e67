WITH answers AS (
    SELECT *, IF(json_valid(body), body, NULL)::JSON AS doc FROM feed_responses WHERE endpoint = 'markets' AND http_status < 400
), lists AS (
    SELECT * EXCLUDE (doc), json_extract(doc, '$[*]') AS items FROM answers
    WHERE json_type(doc, '$') = 'ARRAY' AND list_bool_and([kind = 'OBJECT' FOR kind IN json_type(doc, '$[*]')])
), entries AS (
    SELECT response_id, fetch_timestamp, data_source, unnest(range(len(items)))::INT AS entry_index, unnest(items) AS doc
    FROM lists
)
SELECT response_id, entry_index, 'crypto-raw-data' AS topic,
    nullif(upper(IF(json_type(doc, '$.symbol') = 'VARCHAR', doc ->> '$.symbol', NULL)), '') AS message_key,
    IF(json_type(doc, '$.id') = 'VARCHAR', doc ->> '$.id', NULL) AS coin_id,
    TRY_CAST((doc -> '$.current_price')::VARCHAR AS DOUBLE) AS current_price_usd,
    trunc(TRY_CAST((doc -> '$.market_cap')::VARCHAR AS DOUBLE))::BIGINT AS market_cap_usd,
    TRY_CAST((doc -> '$.price_change_percentage_1h_in_currency')::VARCHAR AS DOUBLE) AS price_change_percentage_1h,
    100 * (ath - nullif(current_price_usd, 0)) / nullif(ath, 0) AS distance_from_ath_percent,
    fetch_timestamp AS producer_timestamp, '1.0' AS producer_version, 'bulk_api' AS fetch_method
FROM (SELECT *, TRY_CAST((doc -> '$.ath')::VARCHAR AS DOUBLE) AS ath FROM entries)
