-- The 20 best and 20 worst routes of every carrier and month.
SELECT carrier, month, report, place, origin, dest, fleet_type, rasm, casm, margin
FROM placed_routes
WHERE place <= 20
