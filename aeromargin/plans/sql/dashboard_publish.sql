-- The manifest of the dashboard's four datasets.
SELECT 'heatmap' AS dataset, carrier, month, count(*) AS row_count, sum(margin) AS margin
FROM network_heatmap
GROUP BY carrier, month
UNION ALL
SELECT 'rankings', carrier, month, count(*), sum(margin)
FROM monthly_route_rankings
GROUP BY carrier, month
UNION ALL
SELECT 'sensitivity', carrier, month, count(*), sum(margin) FILTER (fuel_pct = 0 AND lf_points = 0)
FROM sensitivity_grid
GROUP BY carrier, month
UNION ALL
SELECT 'stage_curve', carrier, month, 8, coalesce(sum((rasm - casm) * asm_m * 1e6), 0)
FROM all_carrier_financials
LEFT JOIN filled_bins USING (carrier, month)
GROUP BY carrier, month
