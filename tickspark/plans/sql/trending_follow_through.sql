WITH answers AS (
    SELECT *, IF(json_valid(body), body, NULL)::JSON AS doc FROM feed_responses WHERE endpoint = 'trending' AND http_status = 200
), entries AS (
    SELECT response_id, fetch_timestamp, unnest(json_extract(doc, '$.coins[*]')) AS entry FROM answers
), sightings AS (
    SELECT IF(json_type(entry, '$.item.id') = 'VARCHAR', entry ->> '$.item.id', NULL) AS coin_id,
        (fetch_timestamp AT TIME ZONE 'UTC')::DATE AS trend_date,
        count(DISTINCT response_id) AS sightings, min(fetch_timestamp) AS first_seen_at
    FROM entries WHERE coin_id IS NOT NULL GROUP BY coin_id, trend_date
), prices AS (
    SELECT * FROM price_ticks WHERE current_price_usd > 0
)
SELECT coin_id, trend_date, sightings, first_seen_at,
    first(current_price_usd ORDER BY fetch_timestamp DESC, tick_id) FILTER (fetch_timestamp <= first_seen_at) AS entry_price,
    first(current_price_usd ORDER BY fetch_timestamp DESC, tick_id)
        FILTER (epoch_us(fetch_timestamp) - epoch_us(first_seen_at) BETWEEN 1 AND 86400000000) AS exit_price,
    100 * (exit_price - entry_price) / entry_price AS return_percent
FROM sightings LEFT JOIN prices USING (coin_id) GROUP BY coin_id, trend_date, sightings, first_seen_at
