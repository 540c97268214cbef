-- Every raw cost row, with its clean carrier, its bucket totals as filed and its largest cell.
SELECT
    entity_id, year, quarter, aircraft_type, received_at,
    upper(regexp_replace(carrier, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS carrier,
    year BETWEEN 1000 AND 9999 AND quarter BETWEEN 1 AND 4 AS valid_period,
    coalesce(pilots.number, 0) + coalesce(crew.number, 0) + coalesce(benefits.number, 0) AS labor,
    coalesce(maint.number, 0) AS maint,
    coalesce(station.number, 0) AS station,
    greatest(
        coalesce(pilots.number, 0), coalesce(crew.number, 0), coalesce(benefits.number, 0),
        coalesce(maint.number, 0), coalesce(station.number, 0)
    ) AS largest_cell
FROM p52_costs
LEFT JOIN cost_numbers pilots ON pilots.cell = pilot_fly_ops
LEFT JOIN cost_numbers crew ON crew.cell = oth_flt_fly_ops
LEFT JOIN cost_numbers benefits ON benefits.cell = benefits_fly_ops
LEFT JOIN cost_numbers maint ON maint.cell = tot_dir_maint
LEFT JOIN cost_numbers station ON station.cell = tot_air_op_expenses
