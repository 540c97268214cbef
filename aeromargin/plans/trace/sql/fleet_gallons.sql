-- Calibrated gallons summed by aircraft type.
SELECT carrier, month, fleet_type, sum(modelled_burn) AS modelled_burn, sum(gallons) AS gallons
FROM fuel_gallon_calibration
GROUP BY ALL
