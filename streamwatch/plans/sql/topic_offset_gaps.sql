SELECT
    feed, partition_id,
    lag(msg_offset) OVER (PARTITION BY feed, partition_id ORDER BY msg_offset) + 1 AS first_missing,
    msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing, broker_time AS resumed_at
FROM (SELECT 'orders' AS feed, * FROM order_messages UNION ALL SELECT 'logs', * FROM log_messages)
QUALIFY missing > 0
