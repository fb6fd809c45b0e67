WITH answers AS (
    SELECT *, IF(json_valid(body), body, NULL)::JSON AS doc FROM coin_responses WHERE http_status < 400
), records AS (
    SELECT response_id, IF(json_type(doc, '$.id') = 'VARCHAR', doc ->> '$.id', NULL) AS coin_id,
        upper(coalesce(IF(json_type(doc, '$.symbol') = 'VARCHAR', doc ->> '$.symbol', NULL), '')) AS symbol,
        IF(json_type(doc, '$.name') = 'VARCHAR', doc ->> '$.name', NULL) AS name,
        TRY_CAST((doc -> '$.market_data.current_price.usd')::VARCHAR AS DOUBLE) AS current_price_usd,
        trunc(TRY_CAST((doc -> '$.market_data.market_cap.usd')::VARCHAR AS DOUBLE))::BIGINT AS market_cap_usd,
        fetch_timestamp AS producer_timestamp, 'main_single' AS data_source, 'single_api' AS fetch_method
    FROM answers WHERE json_type(doc) = 'OBJECT'
)
SELECT response_id, records.response_id IS NOT NULL AS sent, nullif(symbol, '') AS message_key, records.* EXCLUDE (response_id)
FROM coin_responses LEFT JOIN records USING (response_id)
