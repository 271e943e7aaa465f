WITH marked AS (
    SELECT *, coalesce(
        broker_time > lag(broker_time) OVER (PARTITION BY source ORDER BY broker_time)
            + INTERVAL 1 MINUTE,
        true
    ) AS opens
    FROM {{error_instants}}
),
grouped AS (
    SELECT *, max(broker_time) FILTER (opens) OVER (PARTITION BY source ORDER BY broker_time)
        AS burst_start
    FROM marked
)
SELECT source, burst_start, max(broker_time) AS burst_end, sum(at_once)::BIGINT AS errors
FROM grouped
GROUP BY ALL
