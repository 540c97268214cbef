-- Every segment with financials: its month's expenses, and its shares of the month's activity.
SELECT
    *,
    if(sum(burn) OVER network > 0, burn / sum(burn) OVER network, 0) AS burn_share,
    if(sum(block_hours) OVER network > 0, block_hours / sum(block_hours) OVER network, 0)
        AS block_hours_share,
    if(sum(departures) OVER network > 0, departures / sum(departures) OVER network, 0)
        AS departures_share,
    if(sum(pax) OVER network > 0, pax / sum(pax) OVER network, 0) AS pax_share
FROM segment_burn
JOIN all_carrier_financials USING (carrier, month)
WINDOW network AS (PARTITION BY carrier, month)
