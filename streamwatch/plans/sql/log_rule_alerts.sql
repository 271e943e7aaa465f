SELECT partition_id, msg_offset, rule_id, broker_time
FROM {{decoded_logs}} JOIN log_rules ON CASE match_kind
    WHEN 'contains' THEN contains(line, match_text)
    WHEN 'like' THEN line LIKE match_text ESCAPE '\'
END
