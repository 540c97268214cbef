-- Each segment's monthly expenses.
SELECT
    carrier, month, origin, dest, fleet_type,
    fuel_expense, labor_expense, maint_expense, station_other
FROM segment_shares
