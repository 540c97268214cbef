-- Every carrier's segment facts from the traffic files.
SELECT
    carrier, printf('%d-%02d', year, t.month) AS month, origin, dest, aircraft_type AS fleet_type,
    trunc(coalesce(sum(departures_performed), 0))::BIGINT AS departures,
    coalesce(sum(ramp_to_ramp), 0) / 60 AS block_hours,
    coalesce(sum(seats) * avg(distance), 0) AS asms,
    coalesce(sum(passengers) * avg(distance), 0) AS rpms,
    trunc(coalesce(sum(passengers), 0))::BIGINT AS pax
FROM csv_traffic_union t
WHERE carrier <> '' AND origin <> '' AND dest <> '' AND aircraft_type <> ''
GROUP BY ALL
HAVING asms > 0
