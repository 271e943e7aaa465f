SELECT
    partition_id, msg_offset, decoded.id, money, state, bank_no, agent_id, merchant_id, group_id,
    term_type, trade_time, org_type, merchant_filter.id AS filter_id
FROM {{decoded_orders}} decoded JOIN merchant_filter USING (merchant_id)
