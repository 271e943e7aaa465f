WITH events AS (SELECT * FROM order_events WHERE id IS NOT NULL)
SELECT
    id, merchant_id, bank_no, money,
    trade_time AS request_time, trade_time + INTERVAL 2 MINUTE AS deadline
FROM events ANTI JOIN {{pairs}} pair ON pair.id = events.id AND pair.request_time = trade_time
WHERE state = '1'
    AND deadline < (SELECT max(trade_time) - INTERVAL 30 SECOND FROM events WHERE state = '1')
    AND deadline < (SELECT max(trade_time) - INTERVAL 30 SECOND FROM events WHERE state = '2')
