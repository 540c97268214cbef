-- Both revenue estimates of every segment.
SELECT
    carrier, month, origin, dest, fleet_type, revenue AS yield_revenue,
    pax * avg_fare AS fare_revenue,
    CASE WHEN fare_revenue > 0 THEN revenue / fare_revenue END AS revenue_ratio
FROM priced_segments
