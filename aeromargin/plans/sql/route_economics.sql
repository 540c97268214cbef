-- One carrier's economics in one month.
SELECT * EXCLUDE (carrier) FROM all_carrier_economics WHERE carrier = 'WN' AND month = '2023-07'
