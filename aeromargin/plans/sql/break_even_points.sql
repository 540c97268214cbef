-- What each route needs for a margin of 0.
SELECT
    carrier, month, origin, dest, fleet_type, rpms / asms AS load_factor,
    CASE WHEN revenue > 0 AND rpms > 0 THEN load_factor * total_cost / revenue END
        AS break_even_load_factor,
    CASE WHEN rpms > 0 THEN total_cost / rpms END AS break_even_yield,
    CASE WHEN fuel_cost > 0 THEN 100 * margin / fuel_cost END AS break_even_fuel_pct
FROM all_carrier_economics
