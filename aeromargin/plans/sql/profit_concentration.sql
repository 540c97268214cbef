-- A carrier-year's markets from best to worst, with running totals.
SELECT
    carrier, year, origin, dest, row_number() OVER best_first AS place, margin, asms,
    sum(margin) OVER best_first AS running_margin,
    sum(asms) OVER best_first / sum(asms) OVER (PARTITION BY carrier, year) AS running_asm_share
FROM (
    SELECT
        carrier, left(month, 4)::INT AS year, origin, dest, sum(margin) AS margin, sum(asms) AS asms
    FROM all_carrier_economics
    GROUP BY ALL
)
WINDOW best_first AS (PARTITION BY carrier, year ORDER BY margin DESC, origin, dest)
