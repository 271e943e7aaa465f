WITH RECURSIVE instants AS MATERIALIZED {{error_instants}},
alerts AS (
    SELECT source, min(broker_time) AS alert_time FROM instants GROUP BY source
    UNION ALL
    SELECT alerts.source, min(broker_time)
    FROM alerts JOIN instants ON alerts.source IS NOT DISTINCT FROM instants.source
    WHERE broker_time >= alert_time + INTERVAL 5 MINUTE
    GROUP BY alerts.source
)
SELECT alerts.source, alert_time, sum(at_once)::BIGINT AS errors
FROM alerts JOIN instants ON alerts.source IS NOT DISTINCT FROM instants.source
WHERE broker_time >= alert_time AND broker_time < alert_time + INTERVAL 5 MINUTE
GROUP BY ALL
