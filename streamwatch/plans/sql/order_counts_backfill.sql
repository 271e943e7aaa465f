SELECT
    date_trunc('minute', trade_time) AS window_start, bank_no, term_type, state,
    count(*) FILTER (arrival_time < date_trunc('minute', trade_time) + INTERVAL 90 SECOND)
        AS old_cnt,
    count(*) AS new_cnt,
    CASE WHEN old_cnt = 0 THEN 'insert' ELSE 'update' END AS change_kind
FROM order_events
WHERE trade_time IS NOT NULL
GROUP BY window_start, bank_no, term_type, state
HAVING old_cnt < new_cnt
