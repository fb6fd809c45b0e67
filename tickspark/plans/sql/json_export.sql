SELECT tick_id, symbol, name, current_price_usd, market_cap_usd, fetch_timestamp, ath_date, sparkline_7d FROM price_ticks
