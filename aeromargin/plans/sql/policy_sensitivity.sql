-- Each route's range of margins over the valid configurations.
SELECT
    carrier, month, origin, dest, fleet_type,
    min(margin) AS lowest_margin, max(margin) AS highest_margin,
    if(bool_and(margin >= 0), 'earns', if(bool_and(margin < 0), 'loses', 'depends')) AS verdict
FROM configured_allocation
GROUP BY ALL
