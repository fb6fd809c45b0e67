SELECT tick_id, row_number() OVER (ORDER BY fetch_timestamp, tick_id) AS place, symbol, fetch_timestamp, data_source,
    current_price_usd, market_cap_usd, total_volume_usd, price_change_percentage_24h
FROM price_ticks WHERE symbol = 'ZORQ' AND fetch_timestamp >= TIMESTAMPTZ '2025-01-14 18:00:00+00'
ORDER BY place
