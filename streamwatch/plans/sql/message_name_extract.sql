SELECT topic, partition_id, msg_offset, body ->> 'name' AS name
FROM (SELECT *, {{json_body}} AS body FROM log_messages)
WHERE body IS NOT NULL
