-- The two rules on one carrier's segment facts.
SELECT *, failed_rows = 0 AS passed
FROM (
    SELECT
        'asms_cover_rpms' AS rule_name, count(*) AS checked_rows,
        count(*) FILTER ((asms >= rpms) IS NOT TRUE) AS failed_rows
    FROM fact_segments
    UNION ALL
    SELECT 'departures_not_negative', count(*), count(*) FILTER ((departures >= 0) IS NOT TRUE)
    FROM fact_segments
)
