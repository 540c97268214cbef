-- Each segment's three activity shares, whether or not its month has financials.
SELECT
    carrier, month, origin, dest, fleet_type,
    if(sum(block_hours) OVER network > 0, block_hours / sum(block_hours) OVER network, 0)
        AS block_hours_share,
    if(sum(departures) OVER network > 0, departures / sum(departures) OVER network, 0)
        AS departures_share,
    if(sum(pax) OVER network > 0, pax / sum(pax) OVER network, 0) AS pax_share
FROM all_carrier_segments
WINDOW network AS (PARTITION BY carrier, month)
