-- Operating costs per carrier and month: a third of the quarter's.
SELECT
    carrier, printf('%d-%02d', year, quarter * 3 - back) AS month,
    sum(labor_expense) / 3 AS labor_expense,
    sum(maint_expense) / 3 AS maint_expense,
    sum(station_other) / 3 AS station_other
FROM (SELECT *, unnest([2, 1, 0]) AS back FROM kept_costs)
GROUP BY ALL
