-- The airport codes on the tickets.
SELECT filed_as, count(*) AS mentions, left(filed_as, 3) AS airport
FROM (SELECT unnest([origin, dest]) AS filed_as FROM db1b_tickets)
GROUP BY filed_as
