WITH answers AS (
    SELECT *, IF(json_valid(body), body, NULL)::JSON AS doc,
        coalesce(http_status = 200 AND len(json_keys(doc)) > 0, false) AS is_usable
    FROM coin_responses
), supported AS (
    SELECT DISTINCT trim(entry, ' ') AS coin_id
    FROM (SELECT unnest(supported_coins) AS entry FROM job_settings WHERE settings_id = 'default')
    WHERE coin_id != ''
)
SELECT coin_id, count(supported.coin_id) > 0 AS is_supported, count(response_id) AS calls, count(*) FILTER (is_usable) AS usable,
    count(*) FILTER (http_status = 429) AS throttled, calls - usable - throttled AS failed,
    max(fetch_timestamp) FILTER (is_usable) AS last_usable_at
FROM answers FULL JOIN supported USING (coin_id) GROUP BY coin_id
