-- Modelled burn scaled to the month's reported gallons.
SELECT
    * EXCLUDE (asms), coalesce(modelled_burn * calibration_factor, 0) AS gallons,
    CASE WHEN gallons > 0 THEN asms / gallons END AS asms_per_gallon
FROM (
    SELECT
        carrier, month, origin, dest, fleet_type, asms, burn AS modelled_burn,
        CASE WHEN sum(burn) OVER network > 0 THEN fuel_gallons / sum(burn) OVER network END
            AS calibration_factor
    FROM segment_shares
    WINDOW network AS (PARTITION BY carrier, month)
)
