-- The kept tickets per carrier, quarter and market.
SELECT
    carrier, year, quarter, origin, dest,
    count(*) AS tickets, sum(passengers) AS passengers, sum(revenue) AS revenue
FROM kept_tickets
GROUP BY ALL
