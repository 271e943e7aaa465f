WITH marked AS (
    SELECT *, coalesce(came > max(went) OVER (
        PARTITION BY merchant_id ORDER BY came GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS opens
    FROM {{watched_spans}}
),
grouped AS (
    SELECT *, max(came) FILTER (opens) OVER (PARTITION BY merchant_id ORDER BY came) AS opened
    FROM marked
)
SELECT
    merchant_id, nullif(opened, TIMESTAMPTZ '-infinity') AS watched_from,
    nullif(max(went), TIMESTAMPTZ 'infinity') AS watched_until
FROM grouped
GROUP BY merchant_id, opened
