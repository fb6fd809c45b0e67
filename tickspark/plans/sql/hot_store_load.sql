WITH incoming AS (
    SELECT * REPLACE (TRY_CAST(regexp_extract(fetch_timestamp || 'Z', '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d))Z?$', 1) AS TIMESTAMPTZ) AS fetch_timestamp)
    FROM incoming_ticks
), ticks AS (
    SELECT *, symbol IS NOT NULL AND fetch_timestamp IS NOT NULL
        AND coalesce(least(current_price_usd, market_cap_usd, total_volume_usd, market_cap_rank - 1) >= 0, true) AS is_valid,
        row_number() OVER (PARTITION BY is_valid, symbol, fetch_timestamp, data_source ORDER BY record_id NULLS FIRST) AS nth
    FROM (SELECT * FROM price_ticks UNION ALL BY NAME SELECT * EXCLUDE (ath_date, atl_date, last_updated) FROM incoming)
)
SELECT record_id, run_id, symbol, fetch_timestamp, data_source,
    CASE WHEN NOT is_valid THEN 'rejected' WHEN nth > 1 AND data_source IS NOT NULL THEN 'duplicate' ELSE 'inserted' END AS outcome,
    is_valid AS counts_as_stored
FROM ticks WHERE record_id IS NOT NULL
