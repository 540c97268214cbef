-- Each route's stage length and unit figures.
SELECT carrier, month, origin, dest, fleet_type, stage_length, asms, rasm, casm FROM staged_routes
