-- Labor by block hours and departures.
SELECT
    carrier, month, origin, dest, fleet_type, labor_expense, block_hours_share, departures_share,
    labor_expense * (0.7 * block_hours_share + 0.3 * departures_share) AS labor_cost
FROM segment_shares
