-- Every raw traffic row with the rules that it breaks.
SELECT
    *,
    concat_ws(
        ',',
        CASE WHEN coalesce(carrier, '') = '' THEN 'no_carrier' END,
        CASE WHEN NOT valid_period THEN 'bad_period' END,
        CASE WHEN coalesce(origin, '') = '' OR coalesce(dest, '') = '' THEN 'no_airport' END,
        CASE WHEN coalesce(aircraft_type, '') = '' THEN 'no_aircraft_type' END,
        CASE
            WHEN departures_performed IS NULL OR ramp_to_ramp IS NULL OR seats IS NULL
                OR passengers IS NULL OR distance IS NULL
            THEN 'missing_measure'
        END,
        CASE WHEN departures_performed < 0 THEN 'negative_departures' END,
        CASE WHEN passengers > seats THEN 'pax_over_seats' END
    ) AS reasons
FROM clean_traffic
