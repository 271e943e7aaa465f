SELECT
    id, count(*) FILTER (state = '1') AS requests, count(*) FILTER (state = '2') AS completions,
    CASE
        WHEN requests = 0 THEN 'no_request'
        WHEN completions = 0 THEN 'no_completion'
        WHEN completions > 1 THEN 'many_completions'
        WHEN count(DISTINCT money) > 1 THEN 'money_differs'
        WHEN count(DISTINCT bank_no) > 1 OR count(DISTINCT agent_id) > 1
            OR count(DISTINCT merchant_id) > 1 THEN 'route_differs'
    END AS finding,
    max(trade_time) AS last_time
FROM (SELECT DISTINCT * EXCLUDE (arrival_time) FROM order_events)
WHERE id IS NOT NULL AND state IN ('1', '2')
GROUP BY id
HAVING finding IS NOT NULL
