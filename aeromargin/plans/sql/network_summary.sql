-- Route count and plain mean unit revenue and unit cost.
SELECT
    carrier, month, count(*) AS routes,
    round_even(avg(rasm), 3) AS mean_rasm, round_even(avg(casm), 3) AS mean_casm
FROM all_carrier_economics
GROUP BY carrier, month
