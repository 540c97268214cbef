-- The cost files per carrier and month, each file in its own unit.
WITH amounts AS (
    SELECT
        carrier, year, period, reason, cost_bucket,
        if(max(coalesce(number, 0)) OVER (PARTITION BY file_id) < 1e9, 1000, 1) AS unit,
        coalesce(number, 0) * unit AS dollars
    FROM line_verdicts
    JOIN file_cells USING (file_id, line_no)
    JOIN cost_column_discovery USING (file_id, column_no)
    WHERE reason IS DISTINCT FROM 'malformed'
)
SELECT
    carrier, printf('%d-%02d', year, period * 3 - back) AS month,
    sum(dollars) FILTER (cost_bucket = 'labor') / 3 AS labor_expense,
    sum(dollars) FILTER (cost_bucket = 'maintenance') / 3 AS maint_expense,
    sum(dollars) FILTER (cost_bucket = 'station_other') / 3 AS station_other
FROM (SELECT *, unnest([2, 1, 0]) AS back FROM amounts WHERE reason IS NULL AND carrier <> '')
GROUP BY ALL
