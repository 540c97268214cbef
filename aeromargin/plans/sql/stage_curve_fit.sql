-- The capacity-weighted line of ln(casm) on ln(stage length) per carrier and year.
WITH points AS (
    SELECT
        *, sum(w * x) OVER curve / sum(w) OVER curve AS mean_x,
        sum(w * y) OVER curve / sum(w) OVER curve AS mean_y
    FROM (
        SELECT carrier, left(month, 4)::INT AS year, ln(stage_length) AS x, ln(casm) AS y, asms AS w
        FROM staged_routes
        WHERE casm > 0 AND stage_length > 0
    )
    WINDOW curve AS (PARTITION BY carrier, year)
)
SELECT
    carrier, year, observations, mean_y - slope * mean_x AS intercept, slope,
    exp(intercept + slope * ln(1000)) AS casm_at_1000
FROM (
    SELECT
        carrier, year, count(*) AS observations, min(p.mean_x) AS mean_x, min(p.mean_y) AS mean_y,
        CASE WHEN sum(w * (x - p.mean_x) ** 2) / sum(w) >= 1e-4 THEN
            sum(w * (x - p.mean_x) * (y - p.mean_y)) / sum(w * (x - p.mean_x) ** 2)
        END AS slope
    FROM points p
    GROUP BY carrier, year
)
