-- Cheapest paths from each hub, extended for as long as any airport gets cheaper.
WITH RECURSIVE links AS (
    SELECT
        carrier, left(month, 4)::INT AS year, origin AS airport, dest, sum(e.pax) AS pax,
        sum(total_cost) / sum(e.pax) AS cost
    FROM all_carrier_economics e
    GROUP BY ALL
    HAVING sum(e.pax) > 0 AND sum(total_cost) > 0
),
hubs AS (
    SELECT carrier, year, first(airport ORDER BY pax DESC, airport) AS hub
    FROM (SELECT carrier, year, airport, sum(pax) AS pax FROM links GROUP BY ALL)
    GROUP BY ALL
),
reached(carrier, year, airport, hub, least_cost, fewest_legs)
USING KEY (carrier, year, airport) AS (
    SELECT carrier, year, hub, hub, 0::DOUBLE, 0 FROM hubs
    UNION ALL
    SELECT
        l.carrier, l.year, l.dest, changed.hub, min(changed.least_cost + cost),
        min(least(changed.fewest_legs + 1, known.fewest_legs))
    FROM reached changed
    JOIN links l USING (carrier, year, airport)
    LEFT JOIN recurring.reached known
        ON known.carrier = l.carrier AND known.year = l.year AND known.airport = l.dest
    WHERE known.airport IS NULL OR changed.least_cost + cost < known.least_cost
    GROUP BY ALL
)
SELECT * FROM reached
