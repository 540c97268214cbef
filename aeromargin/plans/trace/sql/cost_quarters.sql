-- The bucket totals per carrier and quarter.
SELECT
    carrier, year, quarter, sum(labor_expense) AS labor_expense,
    sum(maint_expense) AS maint_expense, sum(station_other) AS station_other
FROM kept_costs
GROUP BY ALL
