WITH traded AS (SELECT merchant_id, count(*) AS seen FROM order_events GROUP BY ALL),
listed AS (
    SELECT merchant_id, count(*) AS entries, count(*) FILTER (org_type = '1') AS watching
    FROM merchant_filter
    GROUP BY ALL
)
SELECT
    merchant_id, coalesce(seen, 0) AS events, coalesce(entries, 0) AS listings,
    coalesce(watching, 0) AS watched_listings, events * watched_listings AS joined_rows,
    CASE
        WHEN listings = 0 THEN 'unlisted'
        WHEN watched_listings = 0 THEN 'not_watched'
        WHEN events = 0 THEN 'no_orders'
        WHEN watched_listings > 1 THEN 'multiplied'
        ELSE 'ok'
    END AS finding
FROM traded FULL JOIN listed USING (merchant_id)
WHERE merchant_id IS NOT NULL
