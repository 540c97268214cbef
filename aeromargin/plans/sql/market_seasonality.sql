-- Monthly traffic per three-character market, with its share of the quarter.
SELECT
    *, rpms / asms AS load_factor, CASE WHEN pax > 0 THEN rpms / pax END AS stage_length,
    CASE WHEN sum(pax) OVER whole > 0 THEN pax / sum(pax) OVER whole END AS quarter_share
FROM (
    SELECT
        carrier, month, left(s.origin, 3) AS origin, left(s.dest, 3) AS dest,
        left(month, 4)::INT AS year, (right(month, 2)::INT + 2) // 3 AS quarter,
        sum(pax)::BIGINT AS pax, sum(asms) AS asms, sum(rpms) AS rpms
    FROM all_carrier_segments s
    GROUP BY ALL
)
WINDOW whole AS (PARTITION BY carrier, year, quarter, origin, dest)
