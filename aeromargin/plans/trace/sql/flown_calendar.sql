-- The flown months and their calendar parts.
SELECT
    month, count(*) AS segments, year(day) AS year, quarter(day) AS quarter, month(day) AS month_no
FROM (SELECT month, (month || '-01')::DATE AS day FROM all_carrier_segments)
GROUP BY ALL
