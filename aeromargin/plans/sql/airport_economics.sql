-- Half of every route's money at either end, and its traffic at the origin.
SELECT
    carrier, left(month, 4)::INT AS year, airport,
    sum(if(leaving, departures, 0))::BIGINT AS departures,
    sum(if(leaving, pax, 0))::BIGINT AS boarded_pax,
    count(DISTINCT dest) FILTER (leaving) AS destinations,
    sum(revenue / 2) AS revenue, sum(station_cost / 2) AS station_cost, sum(margin / 2) AS margin
FROM (
    SELECT *, unnest([origin, dest]) AS airport, unnest([true, false]) AS leaving
    FROM all_carrier_economics
)
GROUP BY ALL
