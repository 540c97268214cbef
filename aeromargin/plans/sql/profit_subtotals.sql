-- Every route under four periods, for its own carrier and for the industry.
WITH periods AS (
    SELECT
        *, unnest(['month', 'quarter', 'year', 'all']) AS grain,
        unnest([
            month, left(month, 4) || '-Q' || ((right(month, 2)::INT + 2) // 3),
            left(month, 4), 'all'
        ]) AS period
    FROM (SELECT *, unnest([carrier, 'all']) AS heading FROM all_carrier_economics)
)
SELECT
    heading AS carrier, period, grain, count(DISTINCT (origin, dest)) AS markets,
    sum(p.asms) AS asms, sum(p.revenue) AS revenue, sum(fuel_cost) AS fuel_cost,
    sum(labor_cost) AS labor_cost, sum(maint_cost) AS maint_cost, sum(station_cost) AS station_cost,
    sum(margin) AS margin, sum(rpms) / sum(p.asms) AS load_factor,
    sum(p.revenue) / sum(p.asms) AS rasm, sum(total_cost) / sum(p.asms) AS casm
FROM periods p
GROUP BY heading, period, grain
