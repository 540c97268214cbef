-- The first kept row of each feed for every carrier and month.
WITH sightings(feed, carrier, month, received_at) AS (
    SELECT 'traffic', carrier, month, received_at FROM kept_traffic
    UNION ALL
    SELECT 'fuel', carrier, month, received_at FROM kept_fuel
    UNION ALL
    SELECT 'costs', carrier, printf('%d-%02d', year, quarter * 3 - unnest([2, 1, 0])), received_at
    FROM kept_costs
    UNION ALL
    SELECT 'tickets', carrier, printf('%d-%02d', year, quarter * 3 - unnest([2, 1, 0])), received_at
    FROM kept_tickets
)
SELECT
    carrier, month,
    min(first_at) FILTER (feed = 'traffic') AS traffic_at,
    min(first_at) FILTER (feed = 'fuel') AS fuel_at,
    min(first_at) FILTER (feed = 'costs') AS costs_at,
    min(first_at) FILTER (feed = 'tickets') AS tickets_at,
    CASE WHEN count(*) = 4 THEN max(first_at) END AS ready_at
FROM (SELECT feed, carrier, month, min(received_at) AS first_at FROM sightings GROUP BY ALL)
GROUP BY carrier, month
