-- Every segment with its market's fare, the yield that applies to it, and its revenue.
SELECT
    s.*, f.yield_est AS market_yield, f.avg_fare, f.coverage, f.confidence,
    coalesce(f.yield_est, 0.125) AS yield_est,
    s.rpms * coalesce(f.yield_est, 0.125) AS revenue
FROM all_carrier_segments s
LEFT JOIN all_carrier_fares f USING (carrier, month, origin, dest)
