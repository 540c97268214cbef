-- Every non-empty line of every delivered file, with its unquoted cells; null if badly quoted.
SELECT
    *,
    CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda cell: if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
        )
    END AS cells
FROM (
    SELECT file_id, feed, generate_subscripts(texts, 1)::INT AS line_no, unnest(texts) AS line_text
    FROM (
        SELECT *, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS texts
        FROM extract_files
    )
)
WHERE line_text <> ''
