-- The best candidate present for each field of each file.
WITH fields(feed, field_name, candidates) AS (
    SELECT 'traffic', name, upper(name)
    FROM unnest([
        'year', 'month', 'carrier', 'origin', 'dest', 'aircraft_type',
        'departures_performed', 'ramp_to_ramp', 'seats', 'passengers', 'distance'
    ]) names(name)
    UNION ALL
    VALUES
        ('fuel', 'year', 'YEAR'),
        ('fuel', 'month', 'MONTH'),
        ('fuel', 'carrier', 'CARRIER UNIQUECARRIER AIRLINEID'),
        ('fuel', 'gallons',
            'STDOMGALLONS SDOMGALLONS SDOMT_GALLONS TDOMTGALLONS TSGALLONS TOTALGALLONS'),
        ('fuel', 'cost', 'STDOMCOST SDOMCOST SDOMT_COST TDOMTCOST TSCOST TOTALCOST'),
        ('costs', 'year', 'YEAR'),
        ('costs', 'quarter', 'QUARTER'),
        ('costs', 'carrier', 'CARRIER UNIQUECARRIER AIRLINEID'),
        ('tickets', 'year', 'YEAR'),
        ('tickets', 'quarter', 'QUARTER'),
        ('tickets', 'origin', 'ORIGIN'),
        ('tickets', 'dest', 'DEST'),
        ('tickets', 'carrier', 'REPORTING_CARRIER RPCARRIER CARRIER UNIQUECARRIER AIRLINE_ID'),
        ('tickets', 'passengers', 'PASSENGERS PAX'),
        ('tickets', 'total_fare', 'MARKET_FARE MKTFARE'),
        ('tickets', 'average_fare', 'AVERAGE_FARE AVG_FARE FARE')
),
best AS (
    SELECT f.file_id, field_name, clean_name AS source_column, column_no
    FROM (
        SELECT file_id, field_name, string_split(candidates, ' ') AS names
        FROM extract_files JOIN fields USING (feed)
    ) f
    LEFT JOIN extract_headers h ON h.file_id = f.file_id AND list_contains(names, clean_name)
    QUALIFY row_number() OVER (
        PARTITION BY f.file_id, field_name ORDER BY list_position(names, clean_name), column_no
    ) = 1
)
SELECT
    *,
    bool_and(source_column IS NOT NULL OR field_name IN ('total_fare', 'average_fare'))
        OVER (PARTITION BY file_id) AS resolved
FROM best
