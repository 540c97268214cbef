-- One carrier's fare facts.
SELECT * EXCLUDE (carrier) FROM all_carrier_fares WHERE carrier = 'WN'
