-- The bin of each market-month.
SELECT m.*, bin_no, stage_bin
FROM market_lengths m
LEFT JOIN length_bins ON stage_length > low AND stage_length <= high
