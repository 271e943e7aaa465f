SELECT
    trade_time::DATE AS trade_date,
    CASE grouping(agent_id, group_id, merchant_id)
        WHEN 0 THEN 'merchant' WHEN 1 THEN 'group' WHEN 3 THEN 'agent' ELSE 'day'
    END AS grain,
    agent_id, group_id, merchant_id,
    count(*) AS completions, sum(money)::DECIMAL(28, 2) AS money_sum
FROM (SELECT DISTINCT * EXCLUDE (arrival_time) FROM order_events)
WHERE state = '2' AND trade_time IS NOT NULL
GROUP BY trade_date, ROLLUP (agent_id, group_id, merchant_id)
