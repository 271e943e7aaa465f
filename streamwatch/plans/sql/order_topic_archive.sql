SELECT
    trade_time::DATE AS trade_date, partition_id, count(*) AS events,
    sum(money)::DECIMAL(28, 2) AS money_sum,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM {{decoded_orders}}
WHERE trade_time IS NOT NULL
GROUP BY ALL
