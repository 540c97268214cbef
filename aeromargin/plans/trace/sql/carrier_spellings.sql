-- The spellings of one carrier.
SELECT carrier, filed_carrier AS filed_as, count(*) AS row_count
FROM clean_traffic
WHERE carrier = 'WN'
GROUP BY ALL
