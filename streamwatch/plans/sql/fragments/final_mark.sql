-- Windows of order events that end by this time are closed.
SELECT max(trade_time) - INTERVAL 30 SECOND FROM order_events
