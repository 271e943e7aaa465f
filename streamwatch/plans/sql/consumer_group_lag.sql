WITH positions AS (
    SELECT consumer_group, partition_id, next_offset, committed_at
    FROM log_commits
    QUALIFY row_number() OVER (
        PARTITION BY consumer_group, partition_id ORDER BY committed_at DESC, next_offset DESC
    ) = 1
)
SELECT positions.*, count(msg_offset) AS unread
FROM positions LEFT JOIN log_messages
    ON log_messages.partition_id = positions.partition_id AND msg_offset >= next_offset
GROUP BY ALL
