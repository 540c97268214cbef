-- Fuel and operating costs for every month with either filing, flown or not.
SELECT
    carrier, month,
    coalesce(fuel_expense, 0) AS fuel_expense,
    coalesce(labor_expense, 0) AS labor_expense,
    coalesce(maint_expense, 0) AS maint_expense,
    coalesce(station_other, 0) AS station_other,
    coalesce(fuel_gallons, 0) AS fuel_gallons,
    f.fuel_expense IS NOT NULL AS has_fuel,
    c.labor_expense IS NOT NULL AS has_costs
FROM fuel_months f
FULL JOIN cost_months c USING (carrier, month)
