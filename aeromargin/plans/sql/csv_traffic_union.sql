-- The accepted lines of the traffic files, typed.
SELECT
    file_id, line_no, year, period AS month, nullif(carrier, '') AS carrier,
    nullif(texts['origin'], '') AS origin,
    nullif(texts['dest'], '') AS dest,
    nullif(texts['aircraft_type'], '') AS aircraft_type,
    numbers['departures_performed'] AS departures_performed,
    numbers['ramp_to_ramp'] AS ramp_to_ramp,
    numbers['seats'] AS seats,
    numbers['passengers'] AS passengers,
    numbers['distance'] AS distance
FROM line_verdicts
WHERE feed = 'traffic' AND reason IS NULL
