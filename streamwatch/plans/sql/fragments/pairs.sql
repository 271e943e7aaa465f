-- Every request with every completion of its id in the two minutes that follow.
SELECT
    request.id, request.merchant_id, request.bank_no,
    request.trade_time AS request_time, completion.trade_time AS completion_time,
    (epoch_us(completion.trade_time) - epoch_us(request.trade_time)) / 1e6 AS wait_seconds
FROM order_events request JOIN order_events completion USING (id)
WHERE request.state = '1' AND completion.state = '2'
    AND completion.trade_time BETWEEN request.trade_time AND request.trade_time + INTERVAL 2 MINUTE
