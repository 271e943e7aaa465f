WITH keyed AS (
    SELECT
        trade_time, term_type, state,
        unnest([bank_no, agent_id, merchant_id, group_id]) AS group_by,
        unnest(['bank_no', 'agent_id', 'merchant_id', 'group_id']) AS group_by_type
    FROM order_events
)
SELECT
    date_trunc('minute', trade_time) AS window_start,
    date_trunc('minute', trade_time) + INTERVAL 1 MINUTE AS window_end,
    group_by, term_type, state, count(*) AS cnt, group_by_type
FROM keyed
GROUP BY window_start, window_end, group_by, term_type, state, group_by_type
HAVING window_end <= {{final_mark}}
