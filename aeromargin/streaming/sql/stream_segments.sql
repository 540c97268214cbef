-- The segment facts, with the number and the last arrival of the rows behind each.
SELECT *
FROM all_carrier_segments
JOIN (
    SELECT
        carrier, month, origin, dest, fleet_type, count(*) AS source_rows,
        max(received_at) AS last_received_at
    FROM kept_traffic
    GROUP BY ALL
) USING (carrier, month, origin, dest, fleet_type)
