-- Every order message with its typed fields; body is null unless it holds an object.
WITH bodies AS (SELECT *, {{json_body}} AS body FROM order_messages),
texts AS (SELECT *, body ->> 'trade_time' AS time_text, body ->> 'money' AS money_text FROM bodies)
SELECT
    *,
    body ->> 'id' AS id,
    CASE WHEN json_type(body, '$.money') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR regexp_full_match(money_text, '[+-]?(\d+\.?\d*|\.\d+)')
        THEN TRY_CAST(money_text AS DECIMAL(18, 2)) END AS money,
    body ->> 'state' AS state,
    body ->> 'bank_no' AS bank_no,
    body ->> 'agent_id' AS agent_id,
    body ->> 'merchant_id' AS merchant_id,
    body ->> 'group_id' AS group_id,
    body ->> 'term_type' AS term_type,
    {{readable_time}} AS trade_time
FROM texts
