-- The month's eight stage-length bins, empty ones included.
SELECT bin_no, stage_bin, coalesce(asm_m, 0) AS asm_m, rasm, casm, coalesce(routes, 0) AS routes
FROM length_bins
LEFT JOIN (SELECT * FROM filled_bins WHERE carrier = 'WN' AND month = '2023-07') USING (bin_no)
