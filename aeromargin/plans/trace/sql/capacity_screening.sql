-- The segments with and without seat miles.
SELECT
    carrier, month, count(*) FILTER (asms > 0) AS kept_segments,
    count(*) FILTER (asms <= 0) AS dropped_segments,
    coalesce(sum(block_hours) FILTER (asms <= 0), 0) AS dropped_block_hours
FROM segment_metrics
GROUP BY ALL
