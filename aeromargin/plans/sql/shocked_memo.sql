-- The lines of one month's memo with fuel up by 10%, beside their place and unit cost without it.
WITH shocked AS (SELECT * FROM shocked_month_replace WHERE month = '2023-07'),
baseline AS (SELECT * FROM staged_routes WHERE carrier = 'WN' AND month = '2023-07'),
lists AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY report
            ORDER BY if(report = 'top', -margin, margin), origin, dest, fleet_type
        )::INT AS place
    FROM (SELECT *, unnest(['top', 'bottom']) AS report FROM shocked)
    QUALIFY place <= 20
),
unit_costs AS (
    SELECT bin_no, sum(s.total_cost) / sum(s.asms) AS casm
    FROM shocked s
    JOIN baseline USING (origin, dest, fleet_type)
    GROUP BY ALL
)
SELECT
    report, l.place, origin, dest, fleet_type, NULL AS stage_bin, NULL AS routes, NULL AS asm_m,
    l.rasm, l.casm, l.fuel_cost, l.margin, m.place AS baseline_place, b.casm AS baseline_casm
FROM lists l
JOIN baseline b USING (origin, dest, fleet_type)
LEFT JOIN memo_tables m USING (report, origin, dest, fleet_type)
UNION ALL
SELECT
    'curve', bin_no, NULL, NULL, NULL, stage_bin, routes, asm_m, rasm, u.casm, NULL, NULL, NULL,
    c.casm
FROM stage_length_curve c
LEFT JOIN unit_costs u USING (bin_no)
