-- Allocated against reported cost for every flown month and bucket.
WITH allocations AS (
    SELECT
        carrier, month,
        [sum(fuel_cost), sum(labor_cost), sum(maint_cost), sum(station_cost)] AS costs
    FROM all_carrier_economics
    GROUP BY carrier, month
)
SELECT
    *, allocated / nullif(reported, 0) AS allocated_ratio,
    coalesce(abs(allocated - reported) <= 0.02 * abs(reported), false) AS passed
FROM (
    SELECT
        carrier, month, unnest(['fuel', 'labor', 'maintenance', 'station_other']) AS cost_bucket,
        unnest([fuel_expense, labor_expense, maint_expense, station_other]) AS reported,
        unnest(costs) AS allocated
    FROM (SELECT DISTINCT carrier, month FROM all_carrier_segments)
    LEFT JOIN all_carrier_financials USING (carrier, month)
    LEFT JOIN allocations USING (carrier, month)
)
