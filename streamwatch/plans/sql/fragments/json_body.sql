-- The bytes in msg_value as JSON, if they are one object.
CASE WHEN regexp_matches(hex(msg_value), '^(20|09|0A|0D)*7B')
    THEN TRY_CAST(TRY(decode(msg_value)) AS JSON) END
