-- The fuel files per carrier and month.
SELECT
    carrier, printf('%d-%02d', year, period) AS month,
    coalesce(sum(numbers['cost']), 0) AS fuel_expense,
    coalesce(sum(numbers['gallons']), 0) AS fuel_gallons,
    count(DISTINCT file_id) AS files
FROM line_verdicts
WHERE feed = 'fuel' AND reason IS NULL AND carrier <> ''
GROUP BY ALL
