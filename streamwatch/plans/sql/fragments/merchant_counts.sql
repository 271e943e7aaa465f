-- Closed minute counts of orders by merchant, once per watched listing.
WITH events AS (
    SELECT trade_time, merchant_id, term_type, state
    FROM {{decoded_orders}} JOIN merchant_filter USING (merchant_id)
    WHERE org_type = '1' AND trade_time IS NOT NULL
)
SELECT
    date_trunc('minute', trade_time) AS window_start,
    date_trunc('minute', trade_time) + INTERVAL 1 MINUTE AS window_end,
    merchant_id AS group_by, term_type, state, count(*) AS cnt, 'merchant_id' AS group_by_type
FROM events
GROUP BY window_start, window_end, group_by, term_type, state
HAVING window_end <= (SELECT max(trade_time) - INTERVAL 30 SECOND FROM events)
