-- Each flown market's quarterly margin at the sampled fare, with a 95% interval and a verdict.
WITH trips AS (
    SELECT carrier, year, quarter, origin, dest, itin_id, sum(passengers) AS p, sum(revenue) AS f
    FROM kept_tickets
    WHERE passengers > 0
    GROUP BY ALL
),
samples AS (
    SELECT
        carrier, year, quarter, origin, dest, count(*) AS n, any_value(fare) AS avg_fare,
        CASE WHEN n > 1 THEN sqrt(n / (n - 1) * sum((f - fare * p) ^ 2)) / sum(p) END
            AS standard_error
    FROM (
        SELECT *, sum(f) OVER market / sum(p) OVER market AS fare
        FROM trips
        WINDOW market AS (PARTITION BY carrier, year, quarter, origin, dest)
    )
    GROUP BY carrier, year, quarter, origin, dest
),
flown AS (
    SELECT
        carrier, left(month, 4)::INT AS year, ((right(month, 2)::INT + 2) // 3)::INT AS quarter,
        left(e.origin, 3) AS origin, left(e.dest, 3) AS dest,
        sum(e.pax)::BIGINT AS pax, sum(e.total_cost) AS total_cost
    FROM all_carrier_economics e
    GROUP BY ALL
)
SELECT
    flown.*, coalesce(n, 0) AS itineraries, avg_fare, standard_error,
    pax * avg_fare - total_cost AS fare_margin,
    fare_margin - 1.96 * pax * standard_error AS margin_low,
    fare_margin + 1.96 * pax * standard_error AS margin_high,
    CASE
        WHEN itineraries < 2 THEN 'unknown'
        WHEN margin_low > 0 THEN 'earns'
        WHEN margin_high < 0 THEN 'loses'
        ELSE 'undecided'
    END AS verdict
FROM flown
LEFT JOIN samples USING (carrier, year, quarter, origin, dest)
WHERE pax > 0
