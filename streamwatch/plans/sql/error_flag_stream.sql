SELECT partition_id, msg_offset, contains(line, 'error') AS has_error FROM {{decoded_logs}}
