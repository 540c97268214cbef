-- Missing block hours from each aircraft type's line of minutes per departure on distance.
WITH flights AS (SELECT * FROM kept_traffic WHERE departures_performed > 0 AND distance > 0),
points AS (
    SELECT
        *, sum(w * x) OVER fleet / sum(w) OVER fleet AS mean_x,
        sum(w * y) OVER fleet / sum(w) OVER fleet AS mean_y
    FROM (
        SELECT
            fleet_type, distance AS x, ramp_to_ramp / departures_performed AS y,
            departures_performed AS w
        FROM flights
        WHERE ramp_to_ramp > 0
    )
    WINDOW fleet AS (PARTITION BY fleet_type)
),
lines AS (
    SELECT
        fleet_type, min(p.mean_x) AS mean_x, min(p.mean_y) AS mean_y,
        sum(w * (x - p.mean_x) * (y - p.mean_y)) / sum(w * (x - p.mean_x) ** 2) AS slope
    FROM points p
    GROUP BY fleet_type
    HAVING count(DISTINCT x) >= 2
)
SELECT
    carrier, month, origin, dest, fleet_type, count(*) AS gap_rows,
    sum(departures_performed * (mean_y + slope * (distance - mean_x))) / 60 AS imputed_block_hours
FROM flights
LEFT JOIN lines USING (fleet_type)
WHERE (ramp_to_ramp > 0) IS NOT TRUE
GROUP BY ALL
