SELECT
    time_bucket(INTERVAL 5 SECOND, received_at) AS window_start,
    time_bucket(INTERVAL 5 SECOND, received_at) + INTERVAL 5 SECOND AS window_end,
    word, count(*) AS cnt
FROM (SELECT received_at, unnest({{line_words}}) AS word FROM text_lines)
GROUP BY ALL
