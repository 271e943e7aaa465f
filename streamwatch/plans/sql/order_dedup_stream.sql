SELECT DISTINCT * EXCLUDE (arrival_time) FROM order_events WHERE trade_time IS NOT NULL
