-- Every route beside the routes of the same month and stage bin.
WITH peers AS (
    SELECT
        month, stage_bin,
        sum(rasm * asms) / sum(asms) AS peer_rasm, sum(casm * asms) / sum(asms) AS peer_casm
    FROM staged_routes
    GROUP BY ALL
)
SELECT
    carrier, month, origin, dest, fleet_type, stage_length, stage_bin, peer_rasm, peer_casm,
    CASE WHEN peer_casm > 0 THEN casm / peer_casm END AS casm_index
FROM staged_routes
LEFT JOIN peers USING (month, stage_bin)
