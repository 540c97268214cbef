-- Tickets with a carrier, a valid period and both airports, which are cut to three characters.
SELECT *
FROM (
    SELECT
        mkt_id, itin_id, year, quarter, airport_group, market_distance, received_at,
        upper(regexp_replace(reporting_carrier, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
            AS carrier,
        left(t.origin, 3) AS origin, left(t.dest, 3) AS dest,
        coalesce(heads.number, 0) AS passengers, coalesce(paid.number, 0) AS revenue
    FROM db1b_tickets t
    LEFT JOIN ticket_numbers heads ON heads.cell = t.passengers
    LEFT JOIN ticket_numbers paid ON paid.cell = t.market_fare
    WHERE year BETWEEN 1000 AND 9999 AND quarter BETWEEN 1 AND 4
)
WHERE carrier <> '' AND origin <> '' AND dest <> ''
