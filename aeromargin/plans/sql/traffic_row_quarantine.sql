-- The raw traffic rows that break a rule.
SELECT
    entity_id, year, month, filed_carrier AS carrier, origin, dest, aircraft_type, received_at,
    reasons
FROM traffic_faults
WHERE reasons <> ''
