-- Closed minute counts of all orders by bank.
WITH events AS (SELECT * FROM {{decoded_orders}} WHERE trade_time IS NOT NULL)
SELECT
    date_trunc('minute', trade_time) AS window_start,
    date_trunc('minute', trade_time) + INTERVAL 1 MINUTE AS window_end,
    bank_no AS group_by, term_type, state, count(*) AS cnt, 'bank_no' AS group_by_type
FROM events
GROUP BY window_start, window_end, group_by, term_type, state
HAVING window_end <= (SELECT max(trade_time) - INTERVAL 30 SECOND FROM events)
