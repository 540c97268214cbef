-- Ticketed markets whose carrier is not among those that flew them in the quarter.
SELECT t.*, coalesce(len(flown_by), 0) AS nonstop_carriers
FROM ticket_totals t
LEFT JOIN (
    SELECT year, quarter, origin, dest, list(DISTINCT carrier) AS flown_by
    FROM market_seasonality
    GROUP BY ALL
) USING (year, quarter, origin, dest)
WHERE list_contains(flown_by, carrier) IS NOT TRUE
