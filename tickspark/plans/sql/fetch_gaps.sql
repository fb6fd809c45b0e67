WITH steps AS (
    SELECT symbol, lag(fetch_timestamp) OVER (PARTITION BY symbol ORDER BY fetch_timestamp) AS gap_start, fetch_timestamp AS gap_end
    FROM price_ticks WHERE symbol IS NOT NULL AND fetch_timestamp IS NOT NULL
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds, floor(gap_seconds / 300)::BIGINT - 1 AS missed_cycles
FROM steps WHERE gap_seconds > 3600
