-- The texts in the ticket table that are numbers, with their values.
SELECT DISTINCT cell, try_cast(cell AS DOUBLE) AS number
FROM (SELECT unnest([passengers, market_fare]) AS cell FROM db1b_tickets)
WHERE regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    AND isfinite(try_cast(cell AS DOUBLE))
