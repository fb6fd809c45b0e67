SELECT symbol, date_trunc('hour', fetch_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    avg(current_price_usd) AS avg_price, max(current_price_usd) AS max_price, min(current_price_usd) AS min_price,
    avg(total_volume_usd) AS avg_volume, count(*) AS data_points, max(fetch_timestamp) AS last_updated
FROM price_ticks WHERE symbol IS NOT NULL AND fetch_timestamp IS NOT NULL
GROUP BY ALL
