WITH answers AS (
    SELECT *, IF(json_valid(body), body, NULL)::JSON AS doc FROM feed_responses WHERE endpoint = 'fear_greed' AND http_status = 200
)
SELECT response_id,
    TRY_CAST(regexp_extract(coalesce(doc ->> '$.data[0].value', '0'), '^[+-]?\d+$') AS INT) AS fear_greed_value,
    IF(json_type(doc, '$.data[0].value_classification') = 'VARCHAR', doc ->> '$.data[0].value_classification', NULL) AS fear_greed_classification,
    IF(json_type(doc, '$.data[0].timestamp') = 'VARCHAR', doc ->> '$.data[0].timestamp', NULL) AS index_timestamp,
    data_source, fetch_timestamp
FROM answers WHERE json_type(doc, '$.data[0]') = 'OBJECT' AND fear_greed_value IS NOT NULL
