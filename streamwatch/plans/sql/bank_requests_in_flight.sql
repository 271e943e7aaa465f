WITH requests AS (
    SELECT DISTINCT id, bank_no, trade_time AS began
    FROM order_events
    WHERE state = '1' AND id IS NOT NULL AND trade_time IS NOT NULL
),
waits AS (
    SELECT bank_no, began, least(began + INTERVAL 120 SECOND, (
        SELECT min(trade_time) FROM order_events AS answer
        WHERE answer.state = '2' AND answer.id = requests.id AND answer.trade_time >= began
    )) AS ended
    FROM requests
),
clipped AS (
    SELECT bank_no, window_start,
           greatest(began, window_start) AS since,
           least(ended, window_start + INTERVAL 1 MINUTE) AS until
    FROM (
        SELECT *, unnest(range(date_trunc('minute', began), ended, INTERVAL 1 MINUTE)) AS window_start
        FROM waits
        WHERE began < ended
    )
),
instants AS (
    SELECT bank_no, window_start, since, sum(epoch_us(until) - epoch_us(since)) AS waited, (
        SELECT count(*) FROM clipped AS other
        WHERE other.bank_no IS NOT DISTINCT FROM clipped.bank_no
            AND other.window_start = clipped.window_start
            AND other.since <= clipped.since AND clipped.since < other.until
    ) AS waiting
    FROM clipped
    GROUP BY bank_no, window_start, since
)
SELECT bank_no, window_start, max(waiting) AS peak_waiting,
       first(since ORDER BY waiting DESC, since) AS peak_at, sum(waited) / 60e6 AS mean_waiting
FROM instants
GROUP BY bank_no, window_start
