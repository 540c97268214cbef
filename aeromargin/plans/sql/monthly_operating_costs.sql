-- One carrier's operating costs per month.
SELECT * EXCLUDE (carrier) FROM cost_months WHERE carrier = 'WN'
