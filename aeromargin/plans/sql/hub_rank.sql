-- Twenty iterations of passenger-weighted PageRank.
WITH RECURSIVE links AS (
    SELECT *, pax / sum(pax) OVER (PARTITION BY carrier, year, airport) AS share
    FROM (
        SELECT carrier, left(month, 4)::INT AS year, origin AS airport, dest, sum(pax) AS pax
        FROM all_carrier_segments
        GROUP BY ALL
    )
    WHERE pax > 0 AND airport <> dest
),
nodes AS (
    SELECT
        carrier, year, node AS airport, NOT bool_or(leaves) AS dead_end,
        count(*) OVER (PARTITION BY carrier, year) AS size
    FROM (SELECT *, unnest([airport, dest]) AS node, unnest([true, false]) AS leaves FROM links)
    GROUP BY carrier, year, node
),
scores AS (
    SELECT 0 AS step, *, 1 / size AS score FROM nodes
    UNION ALL
    SELECT
        step + 1, carrier, year, airport, dead_end, size,
        0.15 / size + 0.85 * (
            coalesce(inflow, 0)
            + sum(if(dead_end, score, 0)) OVER (PARTITION BY carrier, year) / size
        )
    FROM scores
    LEFT JOIN (
        SELECT carrier, year, dest AS airport, sum(score * share) AS inflow
        FROM scores JOIN links USING (carrier, year, airport)
        GROUP BY carrier, year, dest
    ) USING (carrier, year, airport)
    WHERE step < 20
)
SELECT carrier, year, airport, score FROM scores WHERE step = 20
