WITH coins AS (
    SELECT coin_id, fetch_timestamp::DATE AS trade_date, median(current_price_usd) AS price, median(market_cap_usd::DOUBLE) AS cap
    FROM price_ticks WHERE coin_id IS NOT NULL AND fetch_timestamp IS NOT NULL AND current_price_usd > 0 AND market_cap_usd > 0
    GROUP BY ALL
), days AS (
    SELECT today.trade_date, count(earlier.price) AS constituents,
        coalesce(sum(100 * (today.price / earlier.price - 1) * earlier.cap) / sum(earlier.cap), 0) AS return_percent
    FROM coins today LEFT JOIN coins earlier ON earlier.coin_id = today.coin_id AND earlier.trade_date = today.trade_date - 1
    GROUP BY ALL
)
SELECT *, 1000 * product(1 + return_percent / 100) OVER (ORDER BY trade_date) AS index_level FROM days
