-- Each carrier-month under three fuel shocks and three load-factor shocks.
WITH revenues AS (
    SELECT carrier, month, origin, dest, fleet_type, lf_points, revenue FROM load_factor_shock
    UNION ALL
    SELECT carrier, month, origin, dest, fleet_type, 0, revenue FROM all_carrier_economics
),
costs AS (
    SELECT
        carrier, month, origin, dest, fleet_type, asms, fuel_pct,
        total_cost + fuel_cost * fuel_pct / 100 AS cost
    FROM (SELECT *, unnest([-10, 0, 10]) AS fuel_pct FROM all_carrier_economics)
)
SELECT
    carrier, month, fuel_pct, lf_points, sum(r.revenue) AS revenue, sum(cost) AS total_cost,
    sum(r.revenue) - sum(cost) AS margin, sum(r.revenue) / sum(asms) AS rasm,
    sum(cost) / sum(asms) AS casm, count(*) FILTER (r.revenue < cost) AS loss_routes
FROM revenues r
JOIN costs USING (carrier, month, origin, dest, fleet_type)
GROUP BY ALL
