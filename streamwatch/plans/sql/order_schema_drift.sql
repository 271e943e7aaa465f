WITH bodies AS (
    SELECT
        broker_time, {{json_body}} AS body,
        ['id', 'money', 'state', 'bank_no', 'agent_id', 'merchant_id', 'group_id', 'term_type',
            'trade_time'] AS declared
    FROM order_messages
),
members AS (
    SELECT *, unnest(list_distinct(json_keys(body) || declared)) AS field_name
    FROM bodies
    WHERE body IS NOT NULL
)
SELECT
    date_trunc('hour', broker_time) AS hour_start, field_name,
    CASE coalesce(json_type(body, '$."' || field_name || '"'), 'ABSENT')
        WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'fraction'
        WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'ABSENT' THEN 'absent'
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
    END AS json_kind,
    count(*) AS messages, list_contains(declared, field_name) AS is_declared
FROM members
GROUP BY ALL
