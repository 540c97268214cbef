-- Each segment's yield after the fallback.
SELECT carrier, month, origin, dest, fleet_type, yield_est, market_yield IS NULL AS filled_in
FROM priced_segments
