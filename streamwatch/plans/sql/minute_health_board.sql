WITH messages AS (
    SELECT broker_time, body IS NOT NULL AS readable, state FROM {{decoded_orders}}
    UNION ALL BY NAME
    SELECT broker_time, true AS is_log, contains(line, 'ERROR') AS is_error FROM {{decoded_logs}}
)
SELECT
    date_trunc('minute', broker_time) AS window_start,
    count(*) FILTER (readable) AS order_count, count(*) FILTER (NOT readable) AS unreadable,
    count(*) FILTER (state = '2') AS successes, successes / nullif(order_count, 0) AS success_rate,
    count(is_log) AS log_count, count(*) FILTER (is_error) AS log_errors
FROM messages
GROUP BY window_start
