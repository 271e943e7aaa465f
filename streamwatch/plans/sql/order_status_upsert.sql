SELECT
    id, state, merchant_id, money,
    min(trade_time) OVER (PARTITION BY id) AS first_time, trade_time AS last_time
FROM order_events
WHERE id IS NOT NULL AND trade_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY trade_time DESC, state DESC NULLS LAST, merchant_id DESC NULLS LAST,
        money DESC NULLS LAST
) = 1
