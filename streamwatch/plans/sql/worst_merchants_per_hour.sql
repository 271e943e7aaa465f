WITH asked AS (
    SELECT DISTINCT id, merchant_id, trade_time AS request_time
    FROM order_events
    WHERE state = '1' AND id IS NOT NULL AND merchant_id IS NOT NULL AND trade_time IS NOT NULL
),
answered AS (SELECT DISTINCT id, request_time, true AS is_answered FROM {{pairs}}),
hourly AS (
    SELECT
        date_trunc('hour', request_time) AS hour_start, merchant_id,
        count(*) - count(is_answered) AS unanswered, count(*) AS requests
    FROM asked LEFT JOIN answered USING (id, request_time)
    GROUP BY ALL
)
SELECT
    hour_start,
    row_number() OVER (PARTITION BY hour_start ORDER BY unanswered DESC, merchant_id)::INTEGER
        AS place,
    merchant_id, unanswered, requests
FROM hourly
WHERE unanswered > 0
QUALIFY place <= 10
