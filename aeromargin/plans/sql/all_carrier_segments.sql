-- Monthly traffic per carrier, market and aircraft type, where seats were offered.
SELECT
    carrier, month, origin, dest, fleet_type,
    trunc(coalesce(sum(departures_performed), 0))::BIGINT AS departures,
    coalesce(sum(ramp_to_ramp), 0) / 60 AS block_hours,
    coalesce(sum(seats) * avg(distance), 0) AS asms,
    coalesce(sum(passengers) * avg(distance), 0) AS rpms,
    trunc(coalesce(sum(passengers), 0))::BIGINT AS pax
FROM kept_traffic
GROUP BY ALL
HAVING asms > 0
