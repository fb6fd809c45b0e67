WITH lists AS (
    SELECT IF(json_valid(body), body, NULL)::JSON AS doc FROM feed_responses WHERE endpoint = 'markets' AND http_status < 400
), calls AS (
    SELECT IF(json_valid(body), body, NULL)::JSON AS doc FROM coin_responses WHERE http_status < 400
), records AS (
    SELECT 'bulk' AS producer, unnest(json_extract(doc, '$[*]')) AS entry, '$.current_price' AS price_path FROM lists
    WHERE json_type(doc, '$') = 'ARRAY' AND list_bool_and([kind = 'OBJECT' FOR kind IN json_type(doc, '$[*]')])
    UNION ALL SELECT 'single', doc, '$.market_data.current_price.usd' FROM calls WHERE json_type(doc) = 'OBJECT'
), sent AS (
    SELECT 'scheduled' AS producer, symbol, current_price_usd AS price, price_change_percentage_24h AS change FROM incoming_ticks
    UNION ALL
    SELECT producer, upper(IF(json_type(entry, '$.symbol') = 'VARCHAR', entry ->> '$.symbol', NULL)),
        TRY_CAST((entry -> price_path)::VARCHAR AS DOUBLE),
        IF(producer = 'bulk', TRY_CAST((entry -> '$.price_change_percentage_24h')::VARCHAR AS DOUBLE), NULL)
    FROM records
)
SELECT producer, coalesce(symbol, '') AS symbol, count(*) AS consumed, count(*) FILTER (price <> 0) AS processed,
    consumed - processed AS failed, count(*) FILTER (price <> 0 AND abs(change) > 10) AS alerts
FROM sent GROUP BY 1, 2
