-- All fares, and whether a row received from March 2024 on touched their market and quarter.
WITH touched AS (
    SELECT carrier, year, quarter, origin, dest
    FROM kept_tickets
    WHERE received_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00'
    UNION
    SELECT carrier, year, quarter, left(origin, 3), left(dest, 3)
    FROM kept_traffic
    WHERE received_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00'
)
SELECT f.*, t.year IS NOT NULL AS refreshed
FROM all_carrier_fares f
LEFT JOIN (
    SELECT *, printf('%d-%02d', year, quarter * 3 - unnest([2, 1, 0])) AS month FROM touched
) t USING (carrier, month, origin, dest)
