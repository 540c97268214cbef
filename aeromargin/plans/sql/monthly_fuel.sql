-- One carrier's fuel per month.
SELECT * EXCLUDE (carrier) FROM fuel_months WHERE carrier = 'WN'
