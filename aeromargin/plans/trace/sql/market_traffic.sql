-- The segments summed over fleets.
SELECT carrier, month, origin, dest, sum(pax)::BIGINT AS pax, sum(rpms) AS rpms, sum(asms) AS asms
FROM all_carrier_segments
GROUP BY ALL
