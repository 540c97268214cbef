-- Fuel rows with a carrier and a valid period; unusable amounts are 0.
SELECT *
FROM (
    SELECT
        entity_id, printf('%d-%02d', year, month) AS month, received_at,
        upper(regexp_replace(carrier, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS carrier,
        CASE WHEN isfinite(sdomt_cost) THEN sdomt_cost ELSE 0 END AS fuel_expense,
        CASE WHEN isfinite(sdomt_gallons) THEN sdomt_gallons ELSE 0 END AS fuel_gallons
    FROM p12a_fuel f
    WHERE f.year BETWEEN 1000 AND 9999 AND f.month BETWEEN 1 AND 12
)
WHERE carrier <> ''
