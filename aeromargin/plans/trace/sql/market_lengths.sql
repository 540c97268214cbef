-- Miles per passenger of each market-month.
SELECT carrier, month, origin, dest, CASE WHEN pax > 0 THEN rpms / pax END AS stage_length
FROM market_traffic
