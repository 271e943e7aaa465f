WITH fetches AS (
    SELECT DISTINCT
        poll_id, page_id, url, fetched_at, CASE WHEN http_status = 200 THEN html END AS content
    FROM page_polls
),
compared AS (
    SELECT
        *,
        (epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER page) // 300000000 AS periods,
        lag(content IGNORE NULLS) OVER page AS content_before
    FROM fetches
    WINDOW page AS (PARTITION BY page_id ORDER BY fetched_at, poll_id)
)
SELECT
    page_id, last(url ORDER BY fetched_at, poll_id) AS last_url, count(*) AS polls,
    count(*) - count(content) AS failed_polls,
    sum(greatest(periods - 1, 0))::BIGINT AS missed_polls,
    count(*) FILTER (content <> content_before) AS content_changes
FROM compared
GROUP BY ALL
