-- Each market-month's leader and concentration.
WITH shares AS (
    SELECT *, pax / sum(pax) OVER (PARTITION BY month, origin, dest) AS share
    FROM market_traffic
    WHERE pax > 0
)
SELECT
    month, origin, dest, count(*) AS carriers, sum(s.pax)::BIGINT AS pax,
    first(carrier ORDER BY s.pax DESC, carrier) AS leader, max(share) AS leader_share,
    sum(share * share) AS concentration
FROM shares s
GROUP BY ALL
