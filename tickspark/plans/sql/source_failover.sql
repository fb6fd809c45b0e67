SELECT symbol, time_bucket(INTERVAL 5 MINUTES, fetch_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS cycle_start,
    tick_id, data_source, current_price_usd, coalesce(data_source NOT IN ('main_detail', 'main_markets'), true) AS failed_over,
    count(*) OVER (PARTITION BY symbol, cycle_start) AS candidates
FROM price_ticks WHERE symbol IS NOT NULL AND fetch_timestamp IS NOT NULL AND current_price_usd > 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY symbol, cycle_start
    ORDER BY CASE data_source WHEN 'main_detail' THEN 1 WHEN 'main_markets' THEN 2 WHEN 'backup_feed' THEN 3 ELSE 4 END,
        fetch_timestamp DESC, tick_id)
