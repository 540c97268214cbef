-- Every route with its load factor two points lower and two points higher.
WITH shifted AS (
    SELECT *, least(greatest(base + lf_points / 100, 0), 1) AS load_factor
    FROM (
        SELECT
            carrier, month, origin, dest, fleet_type, e.asms, e.rpms / e.asms AS base, yield_est,
            total_cost, unnest([-2, 2]) AS lf_points
        FROM all_carrier_economics e
        JOIN priced_segments USING (carrier, month, origin, dest, fleet_type)
    )
)
SELECT
    carrier, month, origin, dest, fleet_type, lf_points, load_factor, asms * load_factor AS rpms,
    rpms * yield_est AS revenue, revenue / asms AS rasm, total_cost, revenue - total_cost AS margin
FROM shifted
