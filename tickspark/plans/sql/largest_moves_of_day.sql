SELECT row_number() OVER (ORDER BY abs(price_change_percentage_24h) DESC NULLS LAST, tick_id)::INT AS place,
    tick_id, symbol, name, current_price_usd, price_change_percentage_24h
FROM price_ticks WHERE (batch_timestamp AT TIME ZONE 'UTC')::DATE = DATE '2025-01-15'
QUALIFY place <= 10 ORDER BY place
