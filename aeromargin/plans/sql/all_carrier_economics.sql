-- Revenue, allocated costs and margin of every segment with financials, under the standard policy.
SELECT
    carrier, month, origin, dest, fleet_type, s.departures, s.block_hours, s.asms, s.rpms, s.pax,
    revenue, revenue / s.asms AS rasm,
    fuel_expense * burn_share AS fuel_cost,
    labor_expense * (0.7 * block_hours_share + 0.3 * departures_share) AS labor_cost,
    maint_expense * block_hours_share AS maint_cost,
    station_other * (0.5 * departures_share + 0.5 * pax_share) AS station_cost,
    fuel_cost + labor_cost + maint_cost + station_cost AS total_cost,
    total_cost / s.asms AS casm,
    revenue - total_cost AS margin,
    margin / s.asms AS margin_per_asm
FROM segment_shares s
JOIN priced_segments USING (carrier, month, origin, dest, fleet_type)
