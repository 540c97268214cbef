-- The five effects behind each market's year-on-year margin change.
WITH a_year_on AS (SELECT * REPLACE (month_no + 12 AS month_no) FROM market_results),
sides AS (
    SELECT
        carrier, month_no, origin, dest,
        CASE WHEN p.month IS NULL THEN 'new' WHEN m.month IS NULL THEN 'dropped' ELSE 'kept' END
            AS status,
        coalesce(p.margin, 0) AS prior_margin, coalesce(m.margin, 0) AS margin,
        status = 'kept' AND p.rpms > 0 AS explained,
        if(explained, (m.rpms - p.rpms) * p.revenue / p.rpms, 0) AS traffic_effect,
        if(explained, m.revenue - p.revenue - traffic_effect, 0) AS yield_effect,
        if(explained, (p.asms - m.asms) * p.total_cost / p.asms, 0) AS capacity_effect,
        if(explained, p.total_cost - m.total_cost - capacity_effect, 0) AS unit_cost_effect
    FROM market_results m
    FULL JOIN a_year_on p USING (carrier, month_no, origin, dest)
)
SELECT
    carrier, printf('%d-%02d', month_no // 12, month_no % 12 + 1) AS month,
    * EXCLUDE (carrier, month_no, explained),
    if(explained, 0, margin - prior_margin) AS network_effect
FROM sides
SEMI JOIN (
    SELECT carrier, month_no FROM market_results INTERSECT SELECT carrier, month_no FROM a_year_on
) USING (carrier, month_no)
