-- The economics with each market's stage length and bin.
SELECT routes.*, bin_no, stage_bin
FROM (
    SELECT
        *,
        CASE WHEN sum(pax) OVER market > 0 THEN sum(rpms) OVER market / sum(pax) OVER market END
            AS stage_length
    FROM all_carrier_economics
    WINDOW market AS (PARTITION BY carrier, month, origin, dest)
) routes
LEFT JOIN length_bins ON stage_length > low AND stage_length <= high
