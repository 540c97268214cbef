-- Every raw traffic row, with its clean carrier and with non-finite measures as null.
SELECT
    entity_id, year, month, carrier AS filed_carrier, origin, dest, aircraft_type, received_at,
    upper(regexp_replace(carrier, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS carrier,
    coalesce(year BETWEEN 1000 AND 9999 AND month BETWEEN 1 AND 12, false) AS valid_period,
    CASE WHEN isfinite(departures_performed) THEN departures_performed END AS departures_performed,
    CASE WHEN isfinite(ramp_to_ramp) THEN ramp_to_ramp END AS ramp_to_ramp,
    CASE WHEN isfinite(seats) THEN seats END AS seats,
    CASE WHEN isfinite(passengers) THEN passengers END AS passengers,
    CASE WHEN isfinite(distance) THEN distance END AS distance
FROM t100_traffic
