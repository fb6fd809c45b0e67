WITH incoming AS (
    SELECT * EXCLUDE (ath_date, atl_date, last_updated) REPLACE (TRY_CAST(regexp_extract(
        fetch_timestamp || 'Z', '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d))Z?$', 1) AS TIMESTAMPTZ) AS fetch_timestamp)
    FROM incoming_ticks
), valid AS (
    SELECT * FROM (SELECT * FROM price_ticks UNION ALL BY NAME SELECT * FROM incoming)
    WHERE symbol IS NOT NULL AND fetch_timestamp IS NOT NULL
        AND coalesce(least(current_price_usd, market_cap_usd, total_volume_usd, market_cap_rank - 1) >= 0, true)
), stages AS (
    SELECT 'history' AS stage, * FROM valid WHERE record_id IS NULL
    UNION ALL SELECT 'arrivals', * FROM valid
    UNION ALL SELECT 'cleanup', * FROM valid WHERE fetch_timestamp >= TIMESTAMPTZ '2024-12-16 18:00:00+00'
), latest AS (
    SELECT stage, symbol, fetch_timestamp, data_source, current_price_usd, price_change_percentage_24h FROM stages
    QUALIFY row_number() OVER (PARTITION BY stage, symbol ORDER BY fetch_timestamp DESC, record_id NULLS FIRST, tick_id) = 1
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY stage ORDER BY abs(price_change_percentage_24h) DESC NULLS LAST, symbol) AS place
    FROM latest
)
SELECT * EXCLUDE (place), IF(place <= 20 AND price_change_percentage_24h IS NOT NULL, place, NULL)::INT AS mover_place FROM placed
