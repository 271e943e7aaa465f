WITH timed AS (
    SELECT
        *,
        arrival_time < (SELECT date_trunc('day', max(arrival_time)) FROM order_events) AS is_past
    FROM order_events
    WHERE trade_time IS NOT NULL
),
rated AS (
    SELECT
        *,
        (count(*) FILTER (is_past AND state = '2') OVER kind + 1)
            / (count(*) FILTER (is_past) OVER kind + 2) AS p
    FROM timed
    WINDOW kind AS (PARTITION BY bank_no, term_type)
)
SELECT
    time_bucket(INTERVAL 10 MINUTE, trade_time) AS window_start, bank_no,
    count(*) AS total, count(*) FILTER (state = '2') AS successes, sum(p) AS expected,
    (successes - expected) / sqrt(sum(p * (1 - p))) AS z_score, z_score < -3 AS is_anomaly
FROM rated
WHERE NOT is_past
GROUP BY window_start, bank_no
