-- The months within a carrier's span for which some feed has nothing.
WITH calendar AS (
    SELECT carrier, strftime(day, '%Y-%m') AS month, year(day) AS year, quarter(day) AS quarter
    FROM (
        SELECT carrier, unnest(generate_series(first_day, last_day, INTERVAL 1 MONTH)) AS day
        FROM (
            SELECT
                carrier,
                min(month || '-01')::DATE AS first_day, max(month || '-01')::DATE AS last_day
            FROM all_carrier_segments
            GROUP BY carrier
        )
    )
),
flags AS (
    SELECT
        carrier, month,
        EXISTS (FROM all_carrier_segments s WHERE s.carrier = c.carrier AND s.month = c.month)
            AS has_segments,
        EXISTS (FROM kept_fuel f WHERE f.carrier = c.carrier AND f.month = c.month) AS has_fuel,
        EXISTS (
            FROM kept_costs k
            WHERE k.carrier = c.carrier AND k.year = c.year AND k.quarter = c.quarter
        ) AS has_costs,
        EXISTS (
            FROM kept_tickets t
            WHERE t.carrier = c.carrier AND t.year = c.year AND t.quarter = c.quarter
        ) AS has_tickets
    FROM calendar c
)
SELECT * FROM flags WHERE NOT (has_segments AND has_fuel AND has_costs AND has_tickets)
