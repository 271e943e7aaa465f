SELECT
    logged.partition_id AS log_partition, logged.msg_offset AS log_offset,
    request.partition_id AS order_partition, request.msg_offset AS order_offset,
    id, merchant_id, bank_no, logged.broker_time AS logged_at
FROM {{decoded_logs}} logged JOIN {{decoded_orders}} request
    ON id = nullif(regexp_extract(line, 'order=([A-Za-z0-9]+)', 1), '')
WHERE contains(line, 'ERROR') AND state = '1'
    AND logged.broker_time BETWEEN request.broker_time AND request.broker_time + INTERVAL 2 MINUTE
