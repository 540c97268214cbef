-- Traffic rows with a carrier, a valid period, both airports and an aircraft type.
SELECT
    entity_id, carrier, year, ((month + 2) // 3)::INT AS quarter,
    printf('%d-%02d', year, month) AS month, origin, dest, aircraft_type AS fleet_type,
    departures_performed, ramp_to_ramp, seats, passengers, distance, received_at
FROM clean_traffic
WHERE carrier <> '' AND valid_period AND origin <> '' AND dest <> '' AND aircraft_type <> ''
