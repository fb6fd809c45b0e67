WITH answers AS (
    SELECT *, IF(json_valid(body), body, NULL)::JSON AS doc FROM feed_responses WHERE endpoint = 'global' AND http_status = 200
)
SELECT response_id, fetch_timestamp, data_source,
    TRY_CAST((doc -> '$.data.total_market_cap.usd')::VARCHAR AS DOUBLE) AS total_market_cap_usd,
    TRY_CAST((doc -> '$.data.total_volume.usd')::VARCHAR AS DOUBLE) AS total_volume_24h_usd,
    TRY_CAST((doc -> '$.data.market_cap_percentage.btc')::VARCHAR AS DOUBLE) AS bitcoin_dominance_percentage,
    TRY_CAST((doc -> '$.data.market_cap_percentage.eth')::VARCHAR AS DOUBLE) AS ethereum_dominance_percentage,
    TRY_CAST((doc -> '$.data.active_cryptocurrencies')::VARCHAR AS DOUBLE)::INT AS active_cryptocurrencies,
    TRY_CAST((doc -> '$.data.markets')::VARCHAR AS DOUBLE)::INT AS markets,
    TRY_CAST((doc -> '$.data.market_cap_change_percentage_24h_usd')::VARCHAR AS DOUBLE) AS market_cap_change_percentage_24h,
    coalesce(least(total_market_cap_usd, total_volume_24h_usd, active_cryptocurrencies,
        bitcoin_dominance_percentage, 100 - bitcoin_dominance_percentage,
        ethereum_dominance_percentage, 100 - ethereum_dominance_percentage) >= 0, true) AS stored
FROM answers WHERE json_type(doc, '$.data') = 'OBJECT'
