-- Every cell of every raw measure, classified.
WITH measures(table_name, names) AS (
    VALUES
        ('t100_traffic', [
            'departures_performed', 'ramp_to_ramp', 'seats', 'passengers', 'distance'
        ]),
        ('db1b_tickets', ['passengers', 'market_fare']),
        ('p12a_fuel', ['sdomt_gallons', 'sdomt_cost']),
        ('p52_costs', [
            'pilot_fly_ops', 'oth_flt_fly_ops', 'benefits_fly_ops', 'tot_dir_maint',
            'tot_air_op_expenses'
        ])
),
doubles(table_name, cells) AS (
    SELECT 't100_traffic', [departures_performed, ramp_to_ramp, seats, passengers, distance]
    FROM t100_traffic
    UNION ALL
    SELECT 'p12a_fuel', [sdomt_gallons, sdomt_cost] FROM p12a_fuel
),
texts(table_name, cells) AS (
    SELECT 'db1b_tickets', [passengers, market_fare] FROM db1b_tickets
    UNION ALL
    SELECT
        'p52_costs',
        [pilot_fly_ops, oth_flt_fly_ops, benefits_fly_ops, tot_dir_maint, tot_air_op_expenses]
    FROM p52_costs
),
classified(table_name, place, filled, number) AS (
    SELECT table_name, place, cell IS NOT NULL, CASE WHEN isfinite(cell) THEN cell END
    FROM (SELECT *, generate_subscripts(cells, 1) AS place, unnest(cells) AS cell FROM doubles)
    UNION ALL
    SELECT table_name, place, cell IS NOT NULL, number
    FROM (SELECT *, generate_subscripts(cells, 1) AS place, unnest(cells) AS cell FROM texts)
    LEFT JOIN (SELECT * FROM ticket_numbers UNION SELECT * FROM cost_numbers) USING (cell)
)
SELECT
    table_name, column_name, count(filled) AS row_count,
    count(*) FILTER (NOT filled) AS null_count,
    count(*) FILTER (filled AND number IS NULL) AS junk_count,
    count(*) FILTER (number = 0) AS zero_count, count(*) FILTER (number < 0) AS negative_count,
    min(number) AS min_value, max(number) AS max_value
FROM (SELECT *, generate_subscripts(names, 1) AS place, unnest(names) AS column_name FROM measures)
LEFT JOIN classified USING (table_name, place)
GROUP BY ALL
