WITH days AS (
    SELECT symbol, (fetch_timestamp AT TIME ZONE 'UTC')::DATE AS trade_date,
        first(market_cap_usd ORDER BY fetch_timestamp DESC, tick_id) AS cap,
        CASE WHEN cap < 1e6 THEN 'nano' WHEN cap < 1e8 THEN 'micro' WHEN cap < 1e9 THEN 'small'
        WHEN cap < 1e10 THEN 'medium' WHEN cap < 1e11 THEN 'large' WHEN cap >= 1e11 THEN 'mega' END AS category
    FROM price_ticks WHERE symbol IS NOT NULL AND fetch_timestamp IS NOT NULL AND market_cap_usd > 0
    GROUP BY symbol, trade_date
)
SELECT symbol, trade_date, lag(trade_date) OVER series AS previous_date, lag(category) OVER series AS from_category,
    category AS to_category, cap AS market_cap_usd, IF(cap > lag(cap) OVER series, 'up', 'down') AS direction
FROM days WINDOW series AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY from_category != to_category
