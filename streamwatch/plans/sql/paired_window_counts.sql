SELECT
    date_trunc('minute', completion_time) AS window_start,
    date_trunc('minute', completion_time) + INTERVAL 1 MINUTE AS window_end,
    bank_no, count(*) AS pairs,
    avg(wait_seconds) AS mean_wait_seconds, max(wait_seconds) AS max_wait_seconds
FROM {{pairs}}
GROUP BY ALL
