-- Each ticket's fare split over its legs by great-circle distance.
WITH paths AS (
    SELECT
        row_number() OVER () AS ticket_no, carrier, year, quarter, passengers, revenue,
        if(
            regexp_full_match(airport_group, '[^:]+(:[^:]+)+'),
            string_split(airport_group, ':'),
            [origin, dest]
        ) AS stops
    FROM kept_tickets
),
places AS (
    SELECT airport, radians(latitude) AS lat, radians(longitude) AS lon
    FROM airports
    WHERE isfinite(latitude) AND isfinite(longitude)
),
legs AS (
    SELECT
        l.*, len(stops) - 1 AS legs,
        asin(sqrt(
            sin((d.lat - o.lat) / 2) ** 2 + cos(o.lat) * cos(d.lat) * sin((d.lon - o.lon) / 2) ** 2
        )) AS arc
    FROM (SELECT *, unnest(stops[:-2]) AS origin, unnest(stops[2:]) AS dest FROM paths) l
    LEFT JOIN places o ON o.airport = origin
    LEFT JOIN places d ON d.airport = dest
),
parts AS (
    SELECT
        *,
        count(arc) OVER trip = legs AND sum(arc) OVER trip > 0 AS measurable,
        if(measurable, arc / sum(arc) OVER trip, 1 / legs) AS part
    FROM legs
    WINDOW trip AS (PARTITION BY ticket_no)
)
SELECT
    carrier, year, quarter, origin, dest,
    sum(if(legs = 1, passengers, 0)) AS local_pax,
    sum(if(legs = 1, revenue, 0)) AS local_revenue,
    sum(if(legs > 1, passengers, 0)) AS connecting_pax,
    sum(if(legs > 1, revenue * part, 0)) AS connecting_revenue
FROM parts
GROUP BY ALL
