WITH answers AS (
    SELECT *, IF(json_valid(body), body, NULL)::JSON AS doc FROM feed_responses WHERE endpoint = 'fear_greed' AND http_status = 200
), readings AS (
    SELECT (fetch_timestamp AT TIME ZONE 'UTC')::DATE AS trade_date,
        TRY_CAST(regexp_extract(IF(json_type(doc, '$.data[0].value') = 'VARCHAR', doc ->> '$.data[0].value', NULL), '^[+-]?\d+$') AS INT) AS fear_greed_value,
        IF(json_type(doc, '$.data[0].value_classification') = 'VARCHAR', doc ->> '$.data[0].value_classification', NULL) AS fear_greed_classification
    FROM answers WHERE fear_greed_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trade_date ORDER BY fetch_timestamp DESC, response_id) = 1
), moves AS (
    SELECT symbol, (fetch_timestamp AT TIME ZONE 'UTC')::DATE AS trade_date,
        first(price_change_percentage_24h ORDER BY fetch_timestamp DESC, tick_id) AS change
    FROM price_ticks WHERE symbol IS NOT NULL AND fetch_timestamp IS NOT NULL AND price_change_percentage_24h IS NOT NULL
    GROUP BY ALL
)
SELECT trade_date, count(*) AS symbol_count, count(*) FILTER (change > 0) AS gainers, count(*) FILTER (change < 0) AS losers,
    avg(change) AS avg_change_percent, fear_greed_value, fear_greed_classification
FROM moves LEFT JOIN readings USING (trade_date) GROUP BY ALL
