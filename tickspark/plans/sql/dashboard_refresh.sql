WITH latest AS (
    SELECT * FROM price_ticks WHERE symbol IS NOT NULL AND fetch_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetch_timestamp DESC, tick_id) = 1
), overview AS (
    SELECT * FROM market_overviews WHERE fetch_timestamp IS NOT NULL ORDER BY fetch_timestamp DESC, overview_id LIMIT 1
), runs AS (
    SELECT row_number() OVER (ORDER BY run_timestamp DESC, metric_id)::INT AS place, run_timestamp,
        IF(messages_sent > 0, 100.0::DOUBLE * least(coalesce(records_stored, 0), coalesce(records_uploaded, 0)) / messages_sent, 0) AS rate
    FROM run_metrics WHERE run_timestamp IS NOT NULL
)
SELECT 'top_ranked' AS panel, row_number() OVER (ORDER BY market_cap_rank NULLS FIRST, symbol)::INT AS place,
    symbol, fetch_timestamp AS observed_at, current_price_usd AS panel_value, NULL::VARCHAR AS band
FROM latest QUALIFY place <= 10
UNION ALL
SELECT 'top_movers', row_number() OVER (ORDER BY abs(price_change_percentage_24h) DESC, symbol)::INT AS place,
    symbol, fetch_timestamp, price_change_percentage_24h, NULL
FROM latest WHERE price_change_percentage_24h IS NOT NULL QUALIFY place <= 5
UNION ALL
SELECT 'total_market_cap', 1, NULL, fetch_timestamp, total_market_cap_usd, NULL FROM overview
UNION ALL
SELECT 'dominance', 1, NULL, fetch_timestamp, bitcoin_dominance_percentage AS dominance,
    CASE WHEN dominance >= 50 THEN 'green' WHEN dominance >= 40 THEN 'yellow' WHEN dominance < 40 THEN 'red' END
FROM overview
UNION ALL
SELECT 'timeline', place, NULL, run_timestamp, rate, NULL FROM runs WHERE place <= 10
UNION ALL
SELECT 'success_rate', 1, NULL, run_timestamp, rate, CASE WHEN rate >= 95 THEN 'green' WHEN rate >= 80 THEN 'yellow' ELSE 'red' END
FROM runs WHERE place = 1
