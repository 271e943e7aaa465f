SELECT
    poll_id, page_id, url, fetched_at,
    CASE WHEN contains(html, '特殊工种') THEN 'appeared' ELSE 'vanished' END AS change_kind
FROM (SELECT DISTINCT * FROM page_polls WHERE http_status = 200 AND html IS NOT NULL)
QUALIFY change_kind
    <> lag(change_kind, 1, 'vanished') OVER (PARTITION BY page_id ORDER BY fetched_at, poll_id)
