-- Tickets above four times, or below a quarter of, their market's median fare.
WITH medians AS (
    SELECT year, quarter, origin, dest, list_sort(list(fare))[(count(*) + 1) // 2] AS median_fare
    FROM priced_tickets
    GROUP BY year, quarter, origin, dest
    HAVING count(*) >= 10
)
SELECT
    mkt_id, carrier, year, quarter, origin, dest, fare, median_fare,
    if(fare > median_fare, 'high', 'low') AS side
FROM priced_tickets
JOIN medians USING (year, quarter, origin, dest)
WHERE fare > 4 * median_fare OR fare < median_fare / 4
