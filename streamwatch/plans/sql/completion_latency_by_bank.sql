WITH waits AS (
    SELECT id, bank_no, request_time, min(wait_seconds) AS wait FROM {{pairs}} GROUP BY ALL
),
sorted AS (
    SELECT
        request_time::DATE AS trade_date, bank_no, count(*) AS answered,
        avg(wait) AS mean_seconds, list(wait ORDER BY wait) AS ascending
    FROM waits
    GROUP BY ALL
)
SELECT
    * EXCLUDE (ascending),
    ascending[(50 * answered + 99) // 100] AS p50_seconds,
    ascending[(95 * answered + 99) // 100] AS p95_seconds,
    ascending[(99 * answered + 99) // 100] AS p99_seconds
FROM sorted
