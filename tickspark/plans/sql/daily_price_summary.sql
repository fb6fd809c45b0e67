WITH lake AS (
    SELECT *, batch_timestamp AT TIME ZONE 'UTC' AS processed,
        year(processed)::INT AS year, month(processed)::INT AS month, day(processed)::INT AS day, hour(processed)::INT AS hour
    FROM price_ticks
)
SELECT symbol, year, month, day, avg(current_price_usd) AS avg_price, min(current_price_usd) AS min_price,
    max(current_price_usd) AS max_price, avg(total_volume_usd) AS avg_volume, count(*) AS data_points
FROM lake GROUP BY ALL
