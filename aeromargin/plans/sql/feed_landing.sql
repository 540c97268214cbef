-- The rows of each raw table per clean carrier code, and the ways in which that code was written.
WITH filed(feed, code) AS (
    SELECT 'traffic', carrier FROM t100_traffic
    UNION ALL SELECT 'tickets', reporting_carrier FROM db1b_tickets
    UNION ALL SELECT 'fuel', carrier FROM p12a_fuel
    UNION ALL SELECT 'costs', carrier FROM p52_costs
)
SELECT
    feed, upper(regexp_replace(code, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS carrier,
    count(*) AS row_count, count(DISTINCT code) AS spellings
FROM filed
GROUP BY ALL
