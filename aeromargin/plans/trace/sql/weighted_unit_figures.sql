-- A mean weighted by seat miles is the ratio of the sums.
SELECT carrier, month, sum(revenue) / sum(asms) AS rasm, sum(total_cost) / sum(asms) AS casm
FROM all_carrier_economics
GROUP BY ALL
