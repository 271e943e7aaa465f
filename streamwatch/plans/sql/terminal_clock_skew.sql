WITH leads AS (
    SELECT *, (epoch_us(trade_time) - epoch_us(arrival_time)) / 1e6 AS lead_seconds
    FROM order_events
    WHERE trade_time IS NOT NULL
)
SELECT
    merchant_id, term_type, count(*) AS events,
    count(*) FILTER (lead_seconds > 30) AS ahead, count(*) FILTER (lead_seconds < -86400) AS stale,
    max(lead_seconds) AS greatest_lead_seconds, min(lead_seconds) AS least_lead_seconds
FROM leads
GROUP BY merchant_id, term_type
HAVING ahead > 0 OR stale > 0
