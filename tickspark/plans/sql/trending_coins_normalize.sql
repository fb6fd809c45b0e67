WITH answers AS (
    SELECT *, IF(json_valid(body), body, NULL)::JSON AS doc FROM feed_responses WHERE endpoint = 'trending' AND http_status = 200
), lists AS (
    SELECT * EXCLUDE (doc), json_extract(doc, '$.coins[*]') AS items FROM answers
    WHERE json_type(doc, '$.coins') = 'ARRAY' AND list_bool_and([kind = 'OBJECT' FOR kind IN json_type(doc, '$.coins[*]')])
), entries AS (
    SELECT response_id, fetch_timestamp, data_source, unnest(range(len(items)))::INT AS entry_index, unnest(items) AS doc
    FROM lists
)
SELECT response_id, entry_index,
    IF(json_type(doc, '$.item.id') = 'VARCHAR', doc ->> '$.item.id', NULL) AS coin_id,
    IF(json_type(doc, '$.item.name') = 'VARCHAR', doc ->> '$.item.name', NULL) AS name,
    IF(json_type(doc, '$.item.symbol') = 'VARCHAR', doc ->> '$.item.symbol', NULL) AS symbol,
    TRY_CAST((doc -> '$.item.market_cap_rank')::VARCHAR AS DOUBLE)::INT AS market_cap_rank,
    coalesce(TRY_CAST((doc -> '$.item.score')::VARCHAR AS DOUBLE)::INT, 0) AS trending_score,
    data_source, fetch_timestamp
FROM entries
