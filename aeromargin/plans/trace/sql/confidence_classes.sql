-- The markets in each confidence class.
SELECT
    carrier, month, confidence, count(*) AS markets, min(coverage) AS lowest,
    max(coverage) AS highest
FROM all_carrier_fares
GROUP BY ALL
