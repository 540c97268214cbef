-- Every route's costs under each configuration that has no unknown name.
WITH configs AS (
    SELECT
        config_name,
        map_from_entries(list((cost_bucket || '.' || setting, amount)) FILTER (isfinite(amount)))
            AS amounts,
        coalesce(min(amount) FILTER (cost_bucket = 'fuel' AND isfinite(amount)), 1) AS lowest_rate
    FROM (SELECT DISTINCT * FROM allocation_settings)
    GROUP BY config_name
    HAVING bool_and(
        cost_bucket = 'fuel'
        OR cost_bucket IN ('labor', 'maintenance') AND setting IN ('block_hours', 'departures')
        OR cost_bucket = 'station_other' AND setting IN ('departures', 'pax')
    )
),
burns AS (
    SELECT *, block_hours * coalesce(amounts['fuel.' || fleet_type], lowest_rate) AS own_burn
    FROM (
        SELECT *, unnest((SELECT list(config_name) FROM configs)) AS config_name FROM segment_shares
    )
    JOIN configs USING (config_name)
),
costs AS (
    SELECT
        config_name, carrier, month, origin, dest, fleet_type,
        fuel_expense * if(sum(own_burn) OVER network > 0, own_burn / sum(own_burn) OVER network, 0)
            AS fuel_cost,
        labor_expense * (
            coalesce(amounts['labor.block_hours'], 0) * block_hours_share
            + coalesce(amounts['labor.departures'], 0) * departures_share
        ) AS labor_cost,
        maint_expense * (
            coalesce(amounts['maintenance.block_hours'], 0) * block_hours_share
            + coalesce(amounts['maintenance.departures'], 0) * departures_share
        ) AS maint_cost,
        station_other * (
            coalesce(amounts['station_other.departures'], 0) * departures_share
            + coalesce(amounts['station_other.pax'], 0) * pax_share
        ) AS station_cost
    FROM burns
    WINDOW network AS (PARTITION BY config_name, carrier, month)
)
SELECT
    costs.*, fuel_cost + labor_cost + maint_cost + station_cost AS total_cost,
    revenue - total_cost AS margin
FROM costs
JOIN priced_segments USING (carrier, month, origin, dest, fleet_type)
