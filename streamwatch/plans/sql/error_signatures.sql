SELECT
    regexp_replace(split_part(line, chr(10), 1), '[0-9]+', '#', 'g') AS signature,
    count(*) AS messages, count(DISTINCT msg_key) AS sources,
    min(broker_time) AS first_seen, max(broker_time) AS last_seen
FROM {{decoded_logs}}
WHERE contains(line, 'ERROR')
GROUP BY ALL
