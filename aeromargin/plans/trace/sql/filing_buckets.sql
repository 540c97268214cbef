-- Each kept cost row's bucket totals.
SELECT * EXCLUDE (aircraft_type, received_at) FROM kept_costs
