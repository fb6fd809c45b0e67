SELECT topic, count(*) AS total, count(*) FILTER (outcome = 'sent') AS sent, total - sent AS failed,
    count(*) FILTER (outcome = 'timeout') AS timeouts, count(*) FILTER (outcome = 'broker_error') AS broker_errors,
    failed - timeouts - broker_errors AS other_errors
FROM (SELECT DISTINCT * FROM send_log) GROUP BY topic
