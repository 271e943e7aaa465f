WITH hourly AS (
    SELECT date_trunc('hour', trade_time) AS hour_start, merchant_id, count(*) AS today
    FROM order_events
    WHERE state = '1' AND trade_time IS NOT NULL AND merchant_id IS NOT NULL
    GROUP BY ALL
),
delayed AS (
    SELECT hour_start + INTERVAL 24 HOUR AS hour_start, merchant_id, today AS yesterday FROM hourly
)
SELECT
    hour_start, merchant_id,
    coalesce(today, 0) AS requests, coalesce(yesterday, 0) AS prior_requests,
    (requests - yesterday) / yesterday AS relative_change
FROM hourly FULL JOIN delayed USING (hour_start, merchant_id)
WHERE hour_start <= (SELECT max(hour_start) FROM hourly)
