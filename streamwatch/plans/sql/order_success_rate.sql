SELECT
    date_trunc('minute', trade_time) AS window_start,
    date_trunc('minute', trade_time) + INTERVAL 1 MINUTE AS window_end,
    merchant_id, count(*) AS total, count(*) FILTER (state = '2') AS successes,
    successes / total AS success_rate
FROM order_events
GROUP BY window_start, window_end, merchant_id
HAVING window_end <= {{final_mark}}
