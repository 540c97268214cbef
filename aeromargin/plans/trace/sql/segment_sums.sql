-- The raw measures summed by segment.
SELECT
    carrier, month, origin, dest, fleet_type,
    coalesce(sum(departures_performed), 0) AS departures_performed,
    coalesce(sum(ramp_to_ramp), 0) AS ramp_to_ramp, coalesce(sum(seats), 0) AS seats,
    coalesce(sum(passengers), 0) AS passengers, coalesce(sum(t.distance), 0) AS distance,
    count(t.distance) AS distance_rows
FROM kept_traffic t
GROUP BY ALL
