WITH pairs AS (
    SELECT merchant_id, term_type, state, trade_time, date_trunc('hour', broker_time) AS batch_start,
           date_trunc('minute', trade_time) AS window_start,
           window_start + INTERVAL 1 MINUTE AS window_end
    FROM {{decoded_orders}} JOIN {{watched_spans}} USING (merchant_id)
    WHERE trade_time IS NOT NULL
        AND came < batch_start + INTERVAL 1 HOUR AND batch_start + INTERVAL 1 HOUR <= went
),
marks AS (
    SELECT batch_start, max(max(trade_time)) OVER (ORDER BY batch_start) - INTERVAL 30 SECOND AS mark
    FROM pairs
    GROUP BY batch_start
),
closings AS (
    SELECT window_end, min(batch_start) AS closed_in
    FROM (SELECT DISTINCT window_end FROM pairs) JOIN marks ON window_end <= mark
    GROUP BY window_end
)
SELECT window_start, window_end, merchant_id, term_type, state, count(*) AS cnt, closed_in
FROM pairs JOIN closings USING (window_end)
WHERE batch_start <= closed_in
GROUP BY ALL
