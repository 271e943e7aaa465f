SELECT
    merchant_id, trade_time AS silent_since,
    lead(trade_time) OVER (PARTITION BY merchant_id ORDER BY trade_time) AS resumed_at
FROM (SELECT DISTINCT merchant_id, trade_time FROM order_events WHERE trade_time IS NOT NULL)
WHERE merchant_id IN (SELECT merchant_id FROM merchant_filter WHERE org_type = '1')
QUALIFY coalesce(resumed_at, {{final_mark}}) > trade_time + INTERVAL 30 MINUTE
