-- Allocating from the exported facts gives the same results as allocating from the originals.
SELECT carrier, month, origin, dest, fleet_type, revenue, total_cost, margin
FROM all_carrier_economics
