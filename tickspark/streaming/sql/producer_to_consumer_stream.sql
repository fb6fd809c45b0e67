WITH answers AS (
    SELECT *, IF(json_valid(body), body, NULL)::JSON AS doc FROM feed_responses WHERE endpoint = 'markets' AND http_status < 400
), lists AS (
    SELECT * EXCLUDE (doc), json_extract(doc, '$[*]') AS items FROM answers
    WHERE json_type(doc, '$') = 'ARRAY' AND list_bool_and([kind = 'OBJECT' FOR kind IN json_type(doc, '$[*]')])
), entries AS (
    SELECT response_id, fetch_timestamp, data_source, unnest(range(len(items)))::INT AS entry_index, unnest(items) AS doc
    FROM lists
), ticks AS (
    SELECT *, upper(coalesce(IF(json_type(doc, '$.symbol') = 'VARCHAR', doc ->> '$.symbol', NULL), '')) AS symbol,
        nullif(TRY_CAST((doc -> '$.current_price')::VARCHAR AS DOUBLE), 0) AS price,
        TRY_CAST((doc -> '$.price_change_percentage_24h')::VARCHAR AS DOUBLE) AS change
    FROM entries
)
SELECT symbol, count(*) AS published, count(price) AS processed, published - processed AS failed,
    count(price) FILTER (abs(change) > 10) AS alerts,
    first(price ORDER BY fetch_timestamp DESC, response_id, entry_index) FILTER (price IS NOT NULL) AS last_price,
    CASE WHEN last_price < 0.01 THEN 'micro' WHEN last_price < 1 THEN 'low' WHEN last_price < 100 THEN 'medium'
        WHEN last_price < 1000 THEN 'high' WHEN last_price >= 1000 THEN 'ultra_high' END AS last_price_category
FROM ticks GROUP BY symbol
