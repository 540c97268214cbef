-- Airport pairs with rows more than 5% off their most filed distance.
WITH filed AS (
    SELECT least(origin, dest) AS airport_a, greatest(origin, dest) AS airport_b, distance
    FROM kept_traffic
    WHERE distance IS NOT NULL
),
usual AS (
    SELECT
        airport_a, airport_b, first(distance ORDER BY filings DESC, distance DESC) AS usual_distance
    FROM (SELECT *, count(*) AS filings FROM filed GROUP BY ALL)
    GROUP BY ALL
)
SELECT
    airport_a, airport_b, usual_distance, count(*) AS row_count,
    count(*) FILTER (20 * abs(distance - usual_distance) > abs(usual_distance)) AS conflict_rows,
    min(distance) AS min_distance, max(distance) AS max_distance
FROM filed
JOIN usual USING (airport_a, airport_b)
GROUP BY ALL
HAVING conflict_rows > 0
