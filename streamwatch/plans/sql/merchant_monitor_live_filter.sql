WITH events AS (
    SELECT *, date_trunc('hour', broker_time) + INTERVAL 1 HOUR AS batch_end
    FROM {{decoded_orders}}
    WHERE trade_time IS NOT NULL
)
SELECT
    date_trunc('minute', trade_time) AS window_start, merchant_id, term_type, state, count(*) AS cnt
FROM events JOIN {{watched_spans}} USING (merchant_id)
WHERE came < batch_end AND batch_end <= went
GROUP BY ALL
