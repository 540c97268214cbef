-- Each route's totals and unit figures.
SELECT carrier, month, origin, dest, fleet_type, revenue, total_cost, casm, margin, margin_per_asm
FROM all_carrier_economics
