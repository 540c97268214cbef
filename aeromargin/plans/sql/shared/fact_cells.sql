-- Every number of the three base facts, one per row.
SELECT * EXCLUDE (cells), generate_subscripts(cells, 1) AS column_no, unnest(cells) AS cell
FROM (
    SELECT
        'segments' AS fact, carrier, month, [origin, dest, fleet_type] AS subject,
        [departures, block_hours, asms, rpms, pax] AS cells
    FROM all_carrier_segments
    UNION ALL
    SELECT
        'financials', carrier, month, [],
        [fuel_expense, labor_expense, maint_expense, station_other, fuel_gallons]
    FROM all_carrier_financials
    UNION ALL
    SELECT 'fares', carrier, month, [origin, dest], [yield_est, avg_fare, pax, coverage]
    FROM all_carrier_fares
)
