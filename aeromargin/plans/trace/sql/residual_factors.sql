-- Reported over allocated cost per bucket, or 1 where nothing was allocated.
SELECT
    carrier, month,
    coalesce(fuel_expense / nullif(sum(fuel_cost), 0), 1) AS fuel_cost_factor,
    coalesce(labor_expense / nullif(sum(labor_cost), 0), 1) AS labor_cost_factor,
    coalesce(maint_expense / nullif(sum(maint_cost), 0), 1) AS maint_cost_factor,
    coalesce(station_other / nullif(sum(station_cost), 0), 1) AS station_cost_factor
FROM all_carrier_economics
JOIN all_carrier_financials USING (carrier, month)
GROUP BY carrier, month, fuel_expense, labor_expense, maint_expense, station_other
