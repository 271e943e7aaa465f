WITH events AS (
    SELECT
        *,
        date_trunc('minute', trade_time) AS window_start,
        date_trunc('minute', trade_time) + INTERVAL 1 MINUTE AS window_end,
        2 * epoch_us(broker_time) < (
            SELECT epoch_us(min(broker_time)) + epoch_us(max(broker_time)) FROM order_messages
        ) AS in_first_run
    FROM {{decoded_orders}}
    WHERE trade_time IS NOT NULL
),
marked AS (
    SELECT
        *,
        max(trade_time) FILTER (in_first_run) OVER () - INTERVAL 30 SECOND AS first_mark,
        max(trade_time) OVER () - INTERVAL 30 SECOND AS second_mark
    FROM events
)
SELECT
    window_start, window_end, bank_no, term_type, state, count(*) AS cnt,
    CASE WHEN window_end <= first_mark THEN 1 ELSE 2 END AS run_no
FROM marked
WHERE window_end <= second_mark AND (in_first_run OR run_no = 2)
GROUP BY ALL
