WITH spread AS (
    SELECT
        date_trunc('minute', trade_time) - to_minutes(unnest(range(5))) AS window_start,
        bank_no, state
    FROM order_events
)
SELECT
    window_start, window_start + INTERVAL 5 MINUTE AS window_end, bank_no,
    count(*) FILTER (state = '1') AS requests, count(*) FILTER (state = '2') AS completions,
    completions / requests AS completion_ratio
FROM spread
GROUP BY window_start, bank_no
HAVING requests >= 5 AND 2 * completions < requests AND window_end <= {{final_mark}}
