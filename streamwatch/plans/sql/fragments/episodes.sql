-- Each bank's unbroken runs of failing ten-minute windows.
WITH bad AS (
    SELECT
        bank_no, time_bucket(INTERVAL 10 MINUTE, trade_time) AS window_start,
        count(*) FILTER (state = '1') AS asked, count(*) FILTER (state = '2') AS answered
    FROM order_events
    WHERE trade_time IS NOT NULL AND bank_no IS NOT NULL
    GROUP BY ALL
    HAVING asked >= 5 AND 2 * answered < asked
),
marked AS (
    SELECT *, lag(window_start) OVER (PARTITION BY bank_no ORDER BY window_start)
        IS DISTINCT FROM window_start - INTERVAL 10 MINUTE AS opens
    FROM bad
),
grouped AS (
    SELECT *, max(window_start) FILTER (opens) OVER (PARTITION BY bank_no ORDER BY window_start)
        AS episode_start
    FROM marked
)
SELECT
    bank_no, episode_start, max(window_start) + INTERVAL 10 MINUTE AS episode_end,
    count(*) AS bad_windows, sum(asked)::BIGINT AS requests, sum(answered)::BIGINT AS completions
FROM grouped
GROUP BY ALL
