WITH fronted AS (
    SELECT
        term_type,
        date_trunc('minute', trade_time) + INTERVAL 1 MINUTE AS window_end,
        max(trade_time) OVER (
            ORDER BY epoch_us(arrival_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS front
    FROM order_events
    WHERE trade_time IS NOT NULL
)
SELECT
    term_type, allowance_seconds, count(*) AS events,
    count(*) FILTER (window_end <= front - to_seconds(allowance_seconds)) AS lost,
    lost / events AS lost_share
FROM (SELECT *, unnest([0, 30, 60, 300, 1800, 3600]) AS allowance_seconds FROM fronted)
GROUP BY term_type, allowance_seconds
