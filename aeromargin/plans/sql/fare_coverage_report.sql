-- Traffic and revenue by the confidence of the fare behind them.
SELECT *, CASE WHEN sum(rpms) OVER whole > 0 THEN rpms / sum(rpms) OVER whole END AS rpm_share
FROM (
    SELECT
        carrier, month, coalesce(s.confidence, 'none') AS confidence, count(*) AS routes,
        sum(rpms) AS rpms, sum(revenue) AS revenue
    FROM priced_segments s
    GROUP BY ALL
)
WINDOW whole AS (PARTITION BY carrier, month)
