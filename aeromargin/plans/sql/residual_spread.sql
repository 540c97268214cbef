-- Route costs scaled so that each bucket adds up to its reported total.
SELECT
    * EXCLUDE (asms, revenue), fuel_cost + labor_cost + maint_cost + station_cost AS total_cost,
    total_cost / asms AS casm, revenue - total_cost AS margin, margin / asms AS margin_per_asm
FROM (
    SELECT
        carrier, month, origin, dest, fleet_type, asms, revenue,
        fuel_cost * fuel_cost_factor AS fuel_cost, labor_cost * labor_cost_factor AS labor_cost,
        maint_cost * maint_cost_factor AS maint_cost,
        station_cost * station_cost_factor AS station_cost
    FROM all_carrier_economics
    JOIN residual_factors USING (carrier, month)
)
