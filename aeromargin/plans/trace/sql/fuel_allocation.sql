-- Fuel by share of modelled burn.
SELECT
    carrier, month, origin, dest, fleet_type, fuel_expense, burn_share,
    fuel_expense * burn_share AS fuel_cost
FROM segment_shares
