-- Each segment's revenue.
SELECT carrier, month, origin, dest, fleet_type, rpms, asms, revenue, revenue / asms AS rasm
FROM priced_segments
