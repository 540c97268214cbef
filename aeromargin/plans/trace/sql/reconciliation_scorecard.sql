-- The reconciliation summed over months.
SELECT
    carrier, cost_bucket, count(*) AS months, count(*) FILTER (NOT passed) AS failed_months,
    coalesce(sum(reported), 0) AS reported, coalesce(sum(allocated), 0) AS allocated
FROM cost_reconciliation
GROUP BY ALL
