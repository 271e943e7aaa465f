SELECT DISTINCT poll_id, page_id, url, fetched_at, '特殊工种公告出来了！！！' AS subject, url AS body
FROM page_polls
WHERE contains(html, '特殊工种')
