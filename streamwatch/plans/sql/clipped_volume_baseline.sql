WITH RECURSIVE hourly AS (
    SELECT merchant_id, count(*)::HUGEINT AS events
    FROM order_events
    WHERE trade_time IS NOT NULL AND merchant_id IS NOT NULL
    GROUP BY merchant_id, date_trunc('hour', trade_time)
),
passes AS (
    SELECT merchant_id, count(*) AS active_hours, list(events) AS kept, 0 AS number
    FROM hourly
    GROUP BY merchant_id
    UNION ALL
    SELECT
        merchant_id, active_hours,
        [x FOR x IN kept IF (n * x - total) * (n * x - total) <= 9 * spread] AS inliers, number + 1
    FROM (
        SELECT
            *, len(kept) AS n, list_sum(kept) AS total,
            n * list_sum([x * x FOR x IN kept]) - total * total AS spread
        FROM passes
    )
    WHERE len(inliers) < n
)
SELECT
    merchant_id, active_hours, len(kept) AS kept_hours, list_avg(kept) AS mean_cnt,
    list_stddev_pop(kept) AS stddev_cnt, number AS rounds
FROM passes
QUALIFY number = max(number) OVER (PARTITION BY merchant_id)
