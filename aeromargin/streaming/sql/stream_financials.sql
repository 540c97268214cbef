-- Every filed month, with costs always taken to be in thousands.
WITH costs AS (
    SELECT
        carrier, printf('%d-%02d', year, quarter * 3 - back) AS month,
        sum(labor) * 1000 / 3 AS labor, sum(maint) * 1000 / 3 AS maint,
        sum(station) * 1000 / 3 AS station
    FROM (SELECT *, unnest([2, 1, 0]) AS back FROM clean_costs WHERE carrier <> '' AND valid_period)
    GROUP BY ALL
)
SELECT
    carrier, month,
    coalesce(f.fuel_expense, 0) AS fuel_expense, coalesce(labor, 0) AS labor_expense,
    coalesce(maint, 0) AS maint_expense, coalesce(station, 0) AS station_other,
    coalesce(fuel_gallons, 0) AS fuel_gallons,
    f.fuel_expense IS NOT NULL AS has_fuel, labor IS NOT NULL AS has_costs
FROM fuel_months f
FULL JOIN costs USING (carrier, month)
