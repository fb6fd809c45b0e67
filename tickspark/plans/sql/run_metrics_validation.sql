WITH rated AS (
    SELECT *, IF(messages_sent > 0, 100.0::DOUBLE * least(coalesce(records_stored, 0), coalesce(records_uploaded, 0)) / messages_sent, 0) AS success_rate
    FROM run_metrics
)
SELECT metric_id, success_rate, len(reasons) = 0 AS is_valid, reasons FROM (
    SELECT *, list_filter([
        IF(run_timestamp IS NULL, 'missing_run_timestamp', NULL),
        IF(messages_sent < 0, 'negative_sent', NULL),
        IF(records_stored < 0, 'negative_stored', NULL),
        IF(records_uploaded < 0, 'negative_uploaded', NULL),
        IF(success_rate < 0 OR success_rate > 100, 'rate_range', NULL)
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM rated
)
