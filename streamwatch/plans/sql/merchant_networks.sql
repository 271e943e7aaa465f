WITH RECURSIVE links AS (
    SELECT DISTINCT merchant_id, unnest(['agent ' || agent_id, 'group ' || group_id]) AS hub
    FROM order_events
    WHERE merchant_id IS NOT NULL
),
labels (merchant_id, network_id) USING KEY (merchant_id) AS (
    SELECT DISTINCT merchant_id, merchant_id FROM links
    UNION ALL
    SELECT links.merchant_id, min(offers.network_id)
    FROM (
        SELECT hub, min(network_id) AS network_id
        FROM labels JOIN links USING (merchant_id)
        GROUP BY hub
    ) offers
    JOIN links USING (hub)
    JOIN recurring.labels known ON known.merchant_id = links.merchant_id
    WHERE offers.network_id < known.network_id
    GROUP BY links.merchant_id
)
SELECT *, count(*) OVER (PARTITION BY network_id) AS network_size FROM labels
