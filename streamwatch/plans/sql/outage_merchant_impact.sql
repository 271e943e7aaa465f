WITH asked AS (
    SELECT DISTINCT id, trade_time AS request_time, bank_no, merchant_id, money
    FROM order_events
    WHERE state = '1' AND id IS NOT NULL
),
answered AS (SELECT DISTINCT id, request_time, true AS is_answered FROM {{pairs}})
SELECT
    bank_no, episode_start, episode_end, merchant_id,
    count(*) AS requests, count(*) - count(is_answered) AS unanswered,
    (sum(money) FILTER (is_answered IS NULL))::DECIMAL(28, 2) AS money_at_stake
FROM asked LEFT JOIN answered USING (id, request_time) JOIN {{episodes}} USING (bank_no)
WHERE request_time >= episode_start AND request_time < episode_end
GROUP BY ALL
HAVING unanswered > 0
