-- Runs of three or more losing months. A run starts where the month before was not a loss.
WITH losses AS (
    SELECT
        *,
        lag(month_no) OVER (PARTITION BY carrier, origin, dest ORDER BY month_no)
            IS DISTINCT FROM month_no - 1 AS starts
    FROM (SELECT *, max(month) OVER (PARTITION BY carrier) AS latest FROM market_results)
    WHERE margin < 0
)
SELECT
    carrier, origin, dest, min(month) AS first_month, max(month) AS last_month, count(*) AS months,
    sum(margin) AS margin, max(month) = latest AS ongoing
FROM (
    SELECT *, sum(starts::INT) OVER (PARTITION BY carrier, origin, dest ORDER BY month_no) AS run
    FROM losses
)
GROUP BY carrier, origin, dest, run, latest
HAVING count(*) >= 3
