-- The filed months in which their carrier flew.
SELECT * EXCLUDE (has_fuel, has_costs)
FROM filed_months
SEMI JOIN all_carrier_segments USING (carrier, month)
