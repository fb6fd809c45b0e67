WITH records AS (
    SELECT 0 AS feed, tick_id AS id, coin_id, upper(trim(symbol, ' ')) AS symbol, name, fetch_timestamp FROM price_ticks
    UNION ALL
    SELECT 1, record_id, coin_id, upper(trim(symbol, ' ')), name, TRY_CAST(regexp_extract(
        fetch_timestamp || 'Z', '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d))Z?$', 1) AS TIMESTAMPTZ)
    FROM incoming_ticks
), observed AS (
    SELECT * FROM records WHERE coin_id IS NOT NULL AND name IS NOT NULL AND fetch_timestamp IS NOT NULL AND symbol <> ''
    QUALIFY row_number() OVER (PARTITION BY coin_id, fetch_timestamp ORDER BY feed, id) = 1
), starts AS (
    SELECT *, row_number() OVER coin AS nth, count(*) OVER (PARTITION BY coin_id) AS total FROM observed
    WINDOW coin AS (PARTITION BY coin_id ORDER BY fetch_timestamp)
    QUALIFY lag([symbol, name]) OVER coin IS DISTINCT FROM [symbol, name]
)
SELECT coin_id, (row_number() OVER coin)::INT AS version, symbol, name, fetch_timestamp AS valid_from,
    lead(fetch_timestamp) OVER coin AS valid_to, coalesce(lead(nth) OVER coin, total + 1) - nth AS observations
FROM starts WINDOW coin AS (PARTITION BY coin_id ORDER BY fetch_timestamp)
