-- Monthly yield, average fare, coverage and confidence per ticketed market.
SELECT
    carrier, month, origin, dest,
    if(flown_rpms > 0, month_revenue / flown_rpms, 0.125) AS yield_est,
    CASE WHEN month_pax > 0 THEN month_revenue / month_pax END AS avg_fare,
    month_pax AS pax,
    if(flown_pax > 0, month_pax / flown_pax, 0) AS coverage,
    CASE
        WHEN coverage <= 0.25 + 1e-9 THEN 'low'
        WHEN coverage <= 0.6 + 1e-9 THEN 'medium'
        ELSE 'high'
    END AS confidence
FROM ticket_months
