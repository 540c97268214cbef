-- The ticket files per carrier, quarter and market.
SELECT
    carrier, year, quarter, left(t.origin, 3) AS origin, left(t.dest, 3) AS dest,
    count(*) AS tickets, sum(passengers) AS passengers, sum(revenue) AS revenue
FROM delivered_tickets t
WHERE carrier <> '' AND t.origin <> '' AND t.dest <> ''
GROUP BY ALL
