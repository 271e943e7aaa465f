WITH minutes AS (
    SELECT date_trunc('minute', trade_time) AS minute_start, bank_no, state, count(*) AS events
    FROM order_events
    GROUP BY ALL
)
SELECT
    date_trunc('hour', minute_start) AS hour_start, bank_no, state,
    sum(events)::BIGINT AS cnt, count(*) AS active_minutes, max(events) AS peak_cnt,
    first(minute_start ORDER BY events DESC, minute_start) AS peak_minute
FROM minutes
GROUP BY hour_start, bank_no, state
HAVING hour_start + INTERVAL 1 HOUR <= {{final_mark}}
