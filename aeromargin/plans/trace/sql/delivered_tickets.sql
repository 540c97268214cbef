-- The accepted lines of the ticket files, typed.
SELECT
    file_id, line_no, year, period AS quarter, nullif(carrier, '') AS carrier,
    nullif(texts['origin'], '') AS origin, nullif(texts['dest'], '') AS dest,
    coalesce(numbers['passengers'], 0) AS passengers,
    coalesce(
        if(
            map_contains(texts, 'total_fare'),
            numbers['total_fare'],
            numbers['average_fare'] * numbers['passengers']
        ),
        0
    ) AS revenue
FROM line_verdicts
WHERE feed = 'tickets' AND reason IS NULL
