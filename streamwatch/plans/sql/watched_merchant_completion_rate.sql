WITH events AS (SELECT DISTINCT id, merchant_id, state, trade_time FROM {{decoded_orders}}),
outcomes AS (
    SELECT *, EXISTS (
        SELECT 1 FROM events later
        WHERE later.state = '2' AND later.id = request.id
            AND later.trade_time
                BETWEEN request.trade_time AND request.trade_time + INTERVAL 2 MINUTE
    ) AS answered
    FROM events request
    WHERE state = '1' AND id IS NOT NULL AND trade_time IS NOT NULL
        AND merchant_id IN (SELECT merchant_id FROM merchant_filter WHERE org_type = '1')
)
SELECT
    date_trunc('hour', trade_time) AS hour_start, merchant_id,
    count(*) AS requests, count(*) FILTER (answered) AS completed,
    completed / requests AS completion_rate
FROM outcomes
GROUP BY hour_start, merchant_id
