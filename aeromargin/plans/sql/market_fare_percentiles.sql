-- The lowest fares that hold 10%, 50% and 90% of a market's passengers.
SELECT
    year, quarter, origin, dest, count(*) AS tickets, sum(t.passengers) AS passengers,
    sum(revenue) / sum(t.passengers) AS avg_fare,
    min(fare) FILTER (10 * at_or_below >= everyone) AS p10_fare,
    min(fare) FILTER (2 * at_or_below >= everyone) AS median_fare,
    min(fare) FILTER (10 * at_or_below >= 9 * everyone) AS p90_fare
FROM (
    SELECT
        *, sum(passengers) OVER (market ORDER BY fare) AS at_or_below,
        sum(passengers) OVER market AS everyone
    FROM priced_tickets
    WINDOW market AS (PARTITION BY year, quarter, origin, dest)
) t
GROUP BY ALL
