SELECT
    date_trunc('minute', broker_time) AS window_start,
    date_trunc('minute', broker_time) + INTERVAL 1 MINUTE AS window_end,
    source, count(*) AS messages, count(*) FILTER (contains(line, 'ERROR')) AS errors,
    errors / messages AS error_rate
FROM {{decoded_logs}}
GROUP BY window_start, window_end, source
HAVING window_end <= (SELECT max(broker_time) - INTERVAL 30 SECOND FROM log_messages)
