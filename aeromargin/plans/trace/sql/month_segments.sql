-- One month of the segments.
SELECT * FROM all_carrier_segments WHERE month = '2023-07'
