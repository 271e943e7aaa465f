WITH positions AS (
    SELECT
        partition_id,
        first(next_offset ORDER BY committed_at DESC, next_offset DESC) AS resume_at
    FROM log_commits
    WHERE consumer_group = 'test'
    GROUP BY ALL
)
SELECT partition_id, msg_offset, contains(line, 'error') AS has_error
FROM {{decoded_logs}} JOIN positions USING (partition_id)
WHERE msg_offset >= resume_at
