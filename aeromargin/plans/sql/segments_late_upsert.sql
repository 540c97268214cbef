-- All segments, with what the rows received from October 2023 on did to them.
WITH history AS (
    SELECT
        carrier, month, origin, dest, fleet_type, bool_or(NOT early) AS touched,
        sum(seats) FILTER (early) * avg(distance) FILTER (early) > 0 AS was_stored
    FROM (SELECT *, received_at < TIMESTAMPTZ '2023-10-01 00:00:00+00' AS early FROM kept_traffic)
    GROUP BY ALL
)
SELECT
    s.*,
    if(was_stored IS NOT TRUE, 'inserted', if(touched, 'updated', 'unchanged')) AS change_type
FROM all_carrier_segments s
JOIN history USING (carrier, month, origin, dest, fleet_type)
