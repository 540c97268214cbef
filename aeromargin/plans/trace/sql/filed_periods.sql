-- The periods in the traffic feed, with a key for the valid ones.
SELECT
    year, month, count(*) AS row_count,
    CASE WHEN valid_period THEN printf('%d-%02d', year, month) END AS month_key
FROM clean_traffic
GROUP BY ALL
