-- Each ticketed quarter's three months, with their traffic and their share of the tickets.
SELECT
    t.carrier, t.month, t.origin, t.dest, t.year, t.quarter, t.tickets,
    flown.pax AS flown_pax, flown.rpms AS flown_rpms,
    coalesce(flown.quarter_share, 1 / 3) AS share,
    t.passengers * share AS month_pax,
    t.revenue * share AS month_revenue
FROM (
    SELECT *, printf('%d-%02d', year, quarter * 3 - unnest([2, 1, 0])) AS month FROM ticket_totals
) t
LEFT JOIN market_seasonality flown USING (carrier, month, origin, dest)
