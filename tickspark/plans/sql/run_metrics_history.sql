SELECT metric_id, row_number() OVER (ORDER BY run_timestamp DESC, metric_id) AS place,
    run_timestamp, messages_sent, records_stored, records_uploaded, upload_status,
    IF(messages_sent > 0, 100.0::DOUBLE * least(coalesce(records_stored, 0), coalesce(records_uploaded, 0)) / messages_sent, 0) AS success_rate
FROM run_metrics WHERE run_timestamp >= TIMESTAMPTZ '2025-01-14 18:00:00+00' ORDER BY place
