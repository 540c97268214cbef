-- Each segment's market fare, if it has one.
SELECT
    carrier, month, origin, dest, fleet_type, market_yield AS yield_est, avg_fare, coverage,
    confidence
FROM priced_segments
