-- Every data line of the usable files: its fields by name and, if it is refused, the reason.
WITH fields AS (
    SELECT
        file_id, line_no,
        map(list(field_name), list(cell)) AS texts, map(list(field_name), list(number)) AS numbers
    FROM file_cells
    JOIN extract_field_aliases USING (file_id, column_no)
    GROUP BY ALL
)
SELECT
    file_id, line_no, l.feed, line_text, texts, numbers,
    upper(regexp_replace(texts['carrier'], '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS carrier,
    try_cast(numbers['year'] AS INT) AS year,
    try_cast(coalesce(numbers['month'], numbers['quarter']) AS INT) AS period,
    CASE
        WHEN len(cells) IS DISTINCT FROM width THEN 'malformed'
        WHEN year = numbers['year'] AND year BETWEEN 1000 AND 9999 AND (
            period = numbers['month'] AND period BETWEEN 1 AND 12
            OR period = numbers['quarter'] AND period BETWEEN 1 AND 4
        ) THEN NULL
        ELSE 'bad_period'
    END AS reason
FROM file_lines l
JOIN file_verdicts USING (file_id)
LEFT JOIN fields USING (file_id, line_no)
WHERE refusal IS NULL AND line_no > 1
