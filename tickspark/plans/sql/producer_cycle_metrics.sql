SELECT producer_id, cycle_id, topic, count(*) AS records_fetched, count(*) FILTER (outcome = 'sent') AS records_sent,
    records_fetched - records_sent AS records_failed, 100 * records_sent / records_fetched AS success_rate,
    min(sent_at) AS started_at, (epoch_us(max(sent_at)) - epoch_us(min(sent_at))) / 1e6 AS send_seconds
FROM (SELECT DISTINCT * FROM send_log) GROUP BY producer_id, cycle_id, topic
