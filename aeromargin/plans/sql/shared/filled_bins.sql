-- The stage-length curve of every carrier and month, without its empty bins.
SELECT
    carrier, month, bin_no, sum(asms) / 1e6 AS asm_m,
    sum(rasm * asms) / sum(asms) AS rasm, sum(casm * asms) / sum(asms) AS casm, count(*) AS routes
FROM staged_routes
WHERE bin_no IS NOT NULL
GROUP BY ALL
