-- Which facts of each carrier-month changed after the first close, and its results from all rows.
WITH early_cells AS (SELECT * FROM received_before('2024-11-01', fact_cells)),
differing AS (
    SELECT DISTINCT carrier, month, fact
    FROM early_cells a
    FULL JOIN fact_cells b USING (fact, carrier, month, subject, column_no)
    WHERE a.fact IS NULL OR b.fact IS NULL OR (a.cell IS NULL) <> (b.cell IS NULL)
        OR abs(a.cell - b.cell) > 1e-9 * greatest(1, abs(a.cell), abs(b.cell))
),
changes AS (
    SELECT carrier, month, coalesce(list(fact) FILTER (fact IS NOT NULL), []) AS facts
    FROM (
        SELECT carrier, month FROM received_before('2024-11-01', all_carrier_financials)
        UNION SELECT carrier, month FROM all_carrier_financials
    )
    LEFT JOIN differing USING (carrier, month)
    GROUP BY ALL
),
closed AS (
    SELECT carrier, month, count(*) AS routes, sum(margin) AS margin, count(bin_no) AS binned
    FROM staged_routes
    GROUP BY ALL
),
best AS (
    SELECT carrier, month, sum(margin) AS top_margin
    FROM monthly_route_rankings
    WHERE report = 'top'
    GROUP BY ALL
),
fuller AS (
    SELECT carrier, month, sum(margin) AS lf_margin
    FROM load_factor_shock
    WHERE lf_points = 2
    GROUP BY ALL
)
SELECT
    carrier, month, 'segments' IN facts AS segments_changed,
    'financials' IN facts AS financials_changed, 'fares' IN facts AS fares_changed,
    if(len(facts) > 0, 2, 1) AS close_no, coalesce(routes, 0) AS routes,
    coalesce(margin, 0) AS margin, coalesce(top_margin, 0) AS top_margin,
    coalesce(binned, 0) AS curve_routes, coalesce(lf_margin, 0) AS lf_margin
FROM changes
LEFT JOIN closed USING (carrier, month)
LEFT JOIN best USING (carrier, month)
LEFT JOIN fuller USING (carrier, month)
