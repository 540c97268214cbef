-- One carrier's segment facts.
SELECT * EXCLUDE (carrier) FROM all_carrier_segments WHERE carrier = 'WN'
