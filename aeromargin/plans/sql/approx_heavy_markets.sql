-- The markets with at least one ticket in 2,000.
SELECT origin, dest, (sum(count(*)) OVER ())::BIGINT AS total_tickets, count(*) AS tickets
FROM kept_tickets
GROUP BY origin, dest
QUALIFY 2000 * tickets >= total_tickets
