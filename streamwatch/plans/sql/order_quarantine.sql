SELECT
    partition_id, msg_offset, broker_time,
    CASE
        WHEN msg_value IS NULL OR regexp_full_match(hex(msg_value), '(20|09|0A|0D)*') THEN 'empty'
        WHEN body IS NULL THEN 'malformed'
        WHEN time_text IS NULL THEN 'missing_time'
        WHEN trade_time IS NULL THEN 'bad_time'
        WHEN money_text IS NOT NULL AND money IS NULL THEN 'bad_money'
    END AS reason,
    octet_length(msg_value)::INTEGER AS value_bytes
FROM {{decoded_orders}}
WHERE reason IS NOT NULL
