-- Every log message with its key and value as text, invalid sequences becoming U+FFFD.
SELECT * EXCLUDE (texts), texts[1] AS source, texts[2] AS line
FROM (
    SELECT *, [
        CASE WHEN octet_length(bytes) = 0 THEN '' ELSE array_to_string([
            coalesce(TRY(decode(unhex(piece))), chr(65533))
            FOR piece IN regexp_extract_all(hex(bytes), {{utf8_piece}})
        ], '') END
        FOR bytes IN [msg_key, msg_value]
    ] AS texts
    FROM log_messages
)
