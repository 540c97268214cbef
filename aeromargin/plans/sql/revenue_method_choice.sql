-- Route margins under the revenue method that lies closer to each carrier's reported revenue.
WITH books AS (
    SELECT
        upper(regexp_replace(r.carrier, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS carrier,
        year, quarter, sum(passenger_revenue) FILTER (isfinite(passenger_revenue)) AS reported
    FROM p12_revenue r
    GROUP BY ALL
    HAVING reported > 0
),
declared AS (
    SELECT
        upper(regexp_replace(s.carrier, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS carrier,
        year, quarter,
        sum(ticketed_passengers * sampling_rate / if(sampling_rate > 1, 100, 1))
            / sum(ticketed_passengers) AS rate
    FROM db1b_sampling s
    WHERE isfinite(ticketed_passengers) AND ticketed_passengers > 0
        AND isfinite(sampling_rate) AND sampling_rate BETWEEN 0 AND 100
    GROUP BY ALL
    HAVING rate > 0
),
dated AS (
    SELECT
        p.*, left(month, 4)::INT AS year, (right(month, 2)::INT + 2) // 3 AS quarter,
        coalesce(flown_rpms > 0, false) AS is_sampled
    FROM priced_segments p
    LEFT JOIN ticket_months USING (carrier, month, origin, dest)
),
estimates AS (
    SELECT
        carrier, month, origin, dest, fleet_type, year, quarter, coalesce(rate, 1) AS sampling_rate,
        revenue / if(is_sampled, sampling_rate, 1) AS yield_revenue,
        coalesce(pax * avg_fare, yield_revenue) AS fare_revenue
    FROM dated
    LEFT JOIN declared USING (carrier, year, quarter)
),
errors AS (
    SELECT
        carrier,
        sum(abs(by_yield - reported)) / sum(reported) AS yield_error,
        sum(abs(by_fare - reported)) / sum(reported) AS fare_error
    FROM (
        SELECT carrier, year, quarter, sum(yield_revenue) AS by_yield, sum(fare_revenue) AS by_fare
        FROM estimates
        GROUP BY ALL
    )
    JOIN books USING (carrier, year, quarter)
    GROUP BY ALL
),
restated AS (
    SELECT
        carrier, month, origin, dest, fleet_type, sampling_rate, yield_revenue, fare_revenue,
        yield_error, fare_error, if(fare_error < yield_error - 1e-9, 'fare', 'yield') AS method,
        if(method = 'fare', fare_revenue, yield_revenue) AS revenue, total_cost
    FROM all_carrier_economics
    JOIN estimates USING (carrier, month, origin, dest, fleet_type)
    LEFT JOIN errors USING (carrier)
)
SELECT *, revenue - total_cost AS margin FROM restated
