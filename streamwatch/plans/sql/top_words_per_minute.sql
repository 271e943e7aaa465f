WITH counts AS (
    SELECT date_trunc('minute', received_at) AS window_start, word, count(*) AS cnt
    FROM (SELECT received_at, unnest(string_split(line_text, ' ')) AS word FROM text_lines)
    WHERE word <> ''
    GROUP BY ALL
)
SELECT
    window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, word)::INTEGER AS place,
    word, cnt
FROM counts
QUALIFY place <= 10
