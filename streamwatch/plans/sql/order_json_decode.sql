SELECT
    partition_id, msg_offset, id, money, state, bank_no, agent_id, merchant_id, group_id,
    term_type, trade_time,
    CASE WHEN json_type(body, '$.money') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(money_text AS BIGINT) END AS money_long
FROM {{decoded_orders}}
