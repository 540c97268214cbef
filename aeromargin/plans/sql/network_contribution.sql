-- Each flown market-quarter's margin on its own revenue and on prorated ticket revenue.
WITH flown AS (
    SELECT
        carrier, left(month, 4)::INT AS year, (right(month, 2)::INT + 2) // 3 AS quarter,
        left(e.origin, 3) AS origin, left(e.dest, 3) AS dest,
        sum(total_cost) AS total_cost, sum(margin) AS margin
    FROM all_carrier_economics e
    GROUP BY ALL
)
SELECT
    flown.*, coalesce(l.connecting_revenue, 0) AS connecting_revenue,
    coalesce(l.local_revenue + l.connecting_revenue - total_cost, margin) AS network_margin,
    margin < 0 AND network_margin >= 0 AS feeder
FROM flown
LEFT JOIN leg_revenue_proration l USING (carrier, year, quarter, origin, dest)
