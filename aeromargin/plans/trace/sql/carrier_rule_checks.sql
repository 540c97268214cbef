-- The two segment rules per carrier.
SELECT
    carrier, rule_name, count(*) AS checked_rows,
    count(*) FILTER (holds IS NOT TRUE) AS failed_rows,
    failed_rows = 0 AS passed
FROM (
    SELECT
        carrier, unnest(['asms_cover_rpms', 'departures_not_negative']) AS rule_name,
        unnest([asms >= rpms, departures >= 0]) AS holds
    FROM all_carrier_segments
)
GROUP BY carrier, rule_name
