WITH judged AS (
    SELECT
        bank_no,
        date_trunc('minute', trade_time) AS window_start,
        window_start + INTERVAL 1 MINUTE AS window_end,
        max(trade_time) OVER (
            ORDER BY arrival_time::DATE GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) - INTERVAL 30 SECOND AS mark
    FROM order_events
    WHERE trade_time IS NOT NULL
)
SELECT
    window_start, window_end, bank_no,
    count(*) FILTER (mark IS NULL OR window_end > mark) AS cnt,
    count(*) FILTER (window_end <= mark) AS dropped
FROM judged
WHERE window_end <= {{final_mark}}
GROUP BY ALL
