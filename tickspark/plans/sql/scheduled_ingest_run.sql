WITH answers AS (
    SELECT *, IF(json_valid(body), body, NULL)::JSON AS doc,
        coalesce(http_status = 200 AND len(json_keys(doc)) > 0, false) AS is_usable
    FROM coin_responses
), ticks AS (
    SELECT run_id, response_id, fetch_timestamp, data_source, is_usable,
        upper(coalesce(IF(json_type(doc, '$.symbol') = 'VARCHAR', doc ->> '$.symbol', NULL), '')) AS symbol,
        is_usable AND coalesce(least(
            TRY_CAST((doc -> '$.market_data.current_price.usd')::VARCHAR AS DOUBLE),
            TRY_CAST((doc -> '$.market_data.market_cap.usd')::VARCHAR AS DOUBLE),
            TRY_CAST((doc -> '$.market_data.total_volume.usd')::VARCHAR AS DOUBLE),
            TRY_CAST((doc -> '$.market_cap_rank')::VARCHAR AS DOUBLE) - 1) >= 0, true) AS is_valid
    FROM answers
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY is_valid, symbol, fetch_timestamp, data_source ORDER BY response_id) AS nth
    FROM ticks
)
SELECT run_id, min(fetch_timestamp) AS run_timestamp, IF(bool_or(is_usable), 'success', 'failed') AS status,
    count(*) FILTER (is_usable) AS messages_sent, count(*) FILTER (is_valid) AS records_stored,
    count(*) FILTER (is_valid AND nth = 1) AS records_inserted, messages_sent AS records_uploaded,
    IF(messages_sent > 0, 100 * records_stored / messages_sent, 0) AS success_rate
FROM ranked GROUP BY run_id
