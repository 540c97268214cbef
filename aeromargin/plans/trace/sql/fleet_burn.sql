-- Each segment's burn rate and modelled burn.
SELECT carrier, month, origin, dest, fleet_type, burn_rate, burn FROM segment_burn
