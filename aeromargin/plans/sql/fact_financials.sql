-- One carrier's financial facts.
SELECT * EXCLUDE (carrier) FROM all_carrier_financials WHERE carrier = 'WN'
