-- Cost rows with a carrier and a valid period, in dollars.
SELECT
    entity_id, carrier, year, quarter, aircraft_type, received_at,
    labor * unit AS labor_expense, maint * unit AS maint_expense, station * unit AS station_other
FROM (SELECT *, if(max(largest_cell) OVER () < 1e9, 1000, 1) AS unit FROM clean_costs)
WHERE carrier <> '' AND valid_period
