SELECT
    page_id, phrase_id, count(DISTINCT poll_id) AS polls,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM page_polls JOIN watch_phrases ON phrase <> '' AND contains(html, phrase)
GROUP BY ALL
