-- The store's content when copies of a tick arrive together or in the order of their ids.
SELECT symbol, fetch_timestamp, data_source, tick_id, current_price_usd
FROM price_ticks WHERE symbol IS NOT NULL AND fetch_timestamp IS NOT NULL
QUALIFY data_source IS NULL OR row_number() OVER (PARTITION BY symbol, fetch_timestamp, data_source ORDER BY tick_id) = 1
