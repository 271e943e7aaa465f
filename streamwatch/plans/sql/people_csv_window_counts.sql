SELECT
    scope,
    time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
    time_bucket(INTERVAL 10 MINUTE, event_time) + INTERVAL 10 MINUTE AS window_end,
    name, count(*) AS cnt
FROM (SELECT *, unnest(['all', 'age_over_20']) AS scope FROM {{people}})
WHERE event_time IS NOT NULL AND (scope = 'all' OR age > 20)
GROUP BY ALL
