WITH minutes AS (
    SELECT
        bank_no, date_trunc('minute', trade_time) AS window_start,
        count(*) FILTER (state = '1') AS asked, count(*) FILTER (state = '2') AS answered
    FROM order_events
    WHERE trade_time IS NOT NULL AND bank_no IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT bank_no, midnight, midnight + to_minutes(unnest(range(1440))) AS window_start
    FROM (SELECT DISTINCT bank_no, date_trunc('day', window_start) AS midnight FROM minutes)
)
SELECT
    bank_no, window_start, coalesce(asked, 0) AS requests, coalesce(answered, 0) AS completions,
    (sum(requests) OVER so_far)::BIGINT AS day_requests,
    (sum(completions) OVER so_far)::BIGINT AS day_completions
FROM calendar LEFT JOIN minutes USING (bank_no, window_start)
WINDOW so_far AS (PARTITION BY bank_no, midnight ORDER BY window_start)
