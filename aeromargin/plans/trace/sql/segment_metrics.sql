-- The metrics of every segment, with or without seats.
SELECT
    carrier, month, origin, dest, fleet_type,
    trunc(departures_performed)::BIGINT AS departures, ramp_to_ramp / 60 AS block_hours,
    seats * distance / greatest(distance_rows, 1) AS asms,
    passengers * distance / greatest(distance_rows, 1) AS rpms, trunc(passengers)::BIGINT AS pax
FROM segment_sums
