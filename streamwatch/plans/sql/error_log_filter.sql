SELECT source AS msg_key, line AS msg_value FROM {{decoded_logs}} WHERE contains(line, 'ERROR')
