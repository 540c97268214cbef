-- Each route's operating costs when a flown type's filed costs go to that type's routes alone.
WITH filed AS (
    SELECT
        carrier, printf('%d-%02d', year, quarter * 3 - back) AS month, aircraft_type AS fleet_type,
        sum(labor_expense) / 3 AS labor, sum(maint_expense) / 3 AS maint,
        sum(station_other) / 3 AS station
    FROM (SELECT *, unnest([2, 1, 0]) AS back FROM kept_costs)
    GROUP BY ALL
),
unclaimed AS (
    SELECT carrier, month, sum(labor) AS labor, sum(maint) AS maint, sum(station) AS station
    FROM filed
    ANTI JOIN all_carrier_economics USING (carrier, month, fleet_type)
    GROUP BY ALL
),
shares AS (
    SELECT
        *,
        if(sum(block_hours) OVER own > 0, block_hours / sum(block_hours) OVER own, 0) AS of_hours,
        if(sum(departures) OVER own > 0, departures / sum(departures) OVER own, 0) AS of_flights,
        if(sum(pax) OVER own > 0, pax / sum(pax) OVER own, 0) AS of_pax
    FROM all_carrier_economics
    JOIN activity_shares USING (carrier, month, origin, dest, fleet_type)
    WINDOW own AS (PARTITION BY carrier, month, fleet_type)
),
parts AS (
    SELECT
        carrier, month, origin, dest, fleet_type, revenue - fuel_cost AS after_fuel,
        margin AS baseline_margin,
        coalesce(f.labor, 0) * (0.7 * of_hours + 0.3 * of_flights) AS own_labor,
        coalesce(f.maint, 0) * of_hours AS own_maint,
        coalesce(f.station, 0) * (0.5 * of_flights + 0.5 * of_pax) AS own_station,
        coalesce(u.labor, 0) * (0.7 * block_hours_share + 0.3 * departures_share) AS common_labor,
        coalesce(u.maint, 0) * block_hours_share AS common_maint,
        coalesce(u.station, 0) * (0.5 * departures_share + 0.5 * pax_share) AS common_station
    FROM shares
    LEFT JOIN filed f USING (carrier, month, fleet_type)
    LEFT JOIN unclaimed u USING (carrier, month)
)
SELECT
    carrier, month, origin, dest, fleet_type,
    own_labor + common_labor AS labor_cost,
    own_maint + common_maint AS maint_cost,
    own_station + common_station AS station_cost,
    own_labor + own_maint + own_station AS direct_cost,
    after_fuel - labor_cost - maint_cost - station_cost AS margin,
    baseline_margin
FROM parts
