-- Maintenance by block hours.
SELECT
    carrier, month, origin, dest, fleet_type, maint_expense, block_hours_share, departures_share,
    maint_expense * block_hours_share AS maint_cost
FROM segment_shares
