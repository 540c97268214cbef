-- The economics between areas.
SELECT
    carrier, month,
    coalesce(o.area, 'unknown') AS origin_area, coalesce(d.area, 'unknown') AS dest_area,
    count(*) AS routes, sum(e.asms) AS asms, sum(revenue) AS revenue, sum(e.margin) AS margin,
    sum(e.margin) / sum(e.asms) AS margin_per_asm
FROM all_carrier_economics e
LEFT JOIN airports o ON o.airport = left(origin, 3)
LEFT JOIN airports d ON d.airport = left(dest, 3)
GROUP BY ALL
