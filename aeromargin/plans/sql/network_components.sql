-- Each airport's smallest reachable code, found by passing labels along links until none changes.
WITH RECURSIVE links AS (
    SELECT DISTINCT
        carrier, month, unnest([origin, dest]) AS airport, unnest([dest, origin]) AS other
    FROM all_carrier_segments
),
labels(carrier, month, airport, component) USING KEY (carrier, month, airport) AS (
    SELECT DISTINCT carrier, month, airport, airport FROM links
    UNION ALL
    SELECT l.carrier, l.month, l.other, min(changed.component)
    FROM labels changed
    JOIN links l USING (carrier, month, airport)
    JOIN recurring.labels known
        ON known.carrier = l.carrier AND known.month = l.month AND known.airport = l.other
    WHERE changed.component < known.component
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY carrier, month, component) AS component_airports FROM labels
