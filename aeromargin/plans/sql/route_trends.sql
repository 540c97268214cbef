-- Each market-month joined to its own last thirteen months.
SELECT
    carrier, m.month, origin, dest, m.margin,
    sum(p.margin) FILTER (m.month_no - p.month_no = 1) AS prior_month_margin,
    sum(p.margin) FILTER (m.month_no - p.month_no = 12) AS prior_year_margin,
    count(*) FILTER (m.month_no - p.month_no < 12) AS months_12,
    sum(p.margin) FILTER (m.month_no - p.month_no < 12) AS margin_12,
    sum(p.revenue) FILTER (m.month_no - p.month_no < 12)
        / sum(p.asms) FILTER (m.month_no - p.month_no < 12) AS rasm_12,
    sum(p.total_cost) FILTER (m.month_no - p.month_no < 12)
        / sum(p.asms) FILTER (m.month_no - p.month_no < 12) AS casm_12
FROM market_results m
JOIN market_results p USING (carrier, origin, dest)
WHERE m.month_no - p.month_no BETWEEN 0 AND 12
GROUP BY ALL
